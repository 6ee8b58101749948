-- model: engagement_model
SELECT doctor_id, booking_month, week_of_year, week_status, total_doctor_bookings,
    mobile_doctor_bookings
FROM weekly_with_status
