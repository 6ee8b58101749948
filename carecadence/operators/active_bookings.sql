-- model: engagement_model
SELECT original_booking_id, booking_id, calendar_id, doctor_id, patient_id, created_at, status, source, booked_by, canceled_at, chain_id FROM active
