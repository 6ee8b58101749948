-- model: engagement_model
SELECT doctor_id, booking_month FROM doctor_grid
