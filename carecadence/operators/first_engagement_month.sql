-- model: engagement_model
SELECT doctor_id, booking_month, first_engagement_month, is_first_engagement_month FROM first_engaged
