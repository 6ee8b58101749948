-- model: engagement_model
SELECT patient_id, booking_month, has_any_previous AS is_rebooking, total_bookings FROM fact_patients
