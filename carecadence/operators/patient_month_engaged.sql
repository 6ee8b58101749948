-- model: engagement_model
SELECT patient_id, booking_month, total_bookings, mobile_bookings, is_engaged FROM fact_patients
