-- model: engagement_model
, deliveries AS (
    SELECT 'bookings' AS feed, * FROM bookings UNION ALL SELECT 'external_bookings' AS feed, * FROM external_bookings
),
judged AS (
    SELECT feed, CAST(date_trunc('month', created_at) AS DATE) AS created_month,
        CASE
            WHEN row_number() OVER (
                PARTITION BY id ORDER BY loaded_at DESC, feed DESC, created_at DESC NULLS LAST, doctor_id DESC NULLS LAST
            ) > 1 THEN 'redelivered'
            WHEN id IN (SELECT booking_id FROM doctor_scope) THEN 'counted'
            WHEN id NOT IN (SELECT booking_id FROM latest) THEN 'superseded'
            WHEN id NOT IN (SELECT booking_id FROM active) THEN 'canceled'
            WHEN doctor_id IS NULL OR doctor_id NOT IN (SELECT id FROM doctors) THEN 'unknown_doctor'
            ELSE 'out_of_range'
        END AS outcome
    FROM deliveries
)
SELECT feed, created_month, outcome, count(*) AS event_rows,
    count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY feed, created_month) AS percent_of_month
FROM judged GROUP BY feed, created_month, outcome
