-- model: engagement_model
SELECT doctor_id, booking_month, is_engaged, is_first_engagement_month, first_engagement_month
FROM fact_doctors
