-- model: engagement_model
SELECT chain_id, booking_id, doctor_id, patient_id, created_at, source, booked_by, booking_month FROM doctor_scope
