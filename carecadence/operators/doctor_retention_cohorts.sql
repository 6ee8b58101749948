-- model: engagement_model
SELECT f.booking_month AS cohort_month, m.months_later, count(*) AS doctors,
    count(*) FILTER (WHERE l.is_engaged) AS engaged_doctors,
    count(*) FILTER (WHERE l.is_engaged) / count(*) * 100 AS retention_percent
FROM fact_doctors f
CROSS JOIN (VALUES (1), (3), (6)) m(months_later)
LEFT JOIN fact_doctors l ON l.doctor_id = f.doctor_id AND l.booking_month = f.booking_month + to_months(m.months_later)
WHERE f.is_first_engagement_month AND f.booking_month + to_months(m.months_later + 1) <= DATE '2025-01-15'
GROUP BY ALL
