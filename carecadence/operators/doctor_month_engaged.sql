-- model: engagement_model
SELECT doctor_id, booking_month, is_engaged FROM doctor_engaged
