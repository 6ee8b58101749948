-- model: engagement_model
SELECT booked_by AS value, count(*) AS rows FROM fact
WHERE booked_by IS NOT NULL AND booked_by NOT IN ('Patient', 'Doctor', 'Secretary')
GROUP BY booked_by
