-- model: engagement_model
SELECT patient_id, booking_month, total_bookings, mobile_bookings, is_rebooking FROM patient_activity
