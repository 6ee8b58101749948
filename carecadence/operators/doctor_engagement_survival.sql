-- model: engagement_model
, past AS (
    SELECT doctor_id, booking_month, is_engaged,
        min(booking_month) FILTER (WHERE is_engaged) OVER (PARTITION BY doctor_id) AS first
    FROM fact_doctors
    WHERE booking_month < DATE '2025-01-01'
),
spells AS (
    SELECT doctor_id, count(*) FILTER (WHERE ended IS NULL) AS months, max(ended) IS NOT NULL AS lapsed
    FROM (
        SELECT *, max(CASE WHEN NOT is_engaged THEN booking_month END) OVER (PARTITION BY doctor_id ORDER BY booking_month) AS ended
        FROM past
        WHERE booking_month >= first
    )
    GROUP BY doctor_id
),
counts AS (
    SELECT m AS months_engaged, (SELECT count(*) FROM spells WHERE months >= m) AS doctors_at_risk,
        (SELECT count(*) FROM spells WHERE months = m AND lapsed) AS lapsed_doctors
    FROM (SELECT CAST(unnest(range(1, (SELECT max(months) FROM spells) + 1)) AS INTEGER) AS m)
)
SELECT *, product(1 - lapsed_doctors / doctors_at_risk) OVER (ORDER BY months_engaged) * 100 AS survival_percent FROM counts
