-- model: engagement_model
SELECT * FROM next_month
