-- model: engagement_model
SELECT doctor_id, booking_month, total_bookings, total_patient_bookings, total_doctor_bookings
FROM doctor_counts
