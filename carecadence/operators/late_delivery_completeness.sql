WITH deliveries AS (
    SELECT 'bookings' AS feed, id, created_at, loaded_at FROM bookings
    UNION ALL
    SELECT 'external_bookings', id, created_at, loaded_at FROM external_bookings
),
firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY loaded_at, created_at NULLS FIRST) = 1
),
counts AS (
    SELECT feed, CAST(date_trunc('month', created_at) AS DATE) AS booking_month,
        greatest(CAST(loaded_at AS DATE) - last_day(created_at), 0) AS days_after_month_end, count(*) AS new_events
    FROM firsts WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT a.*, (SELECT sum(b.new_events) FILTER (WHERE b.days_after_month_end <= a.days_after_month_end) / sum(b.new_events) * 100
    FROM counts b WHERE b.feed = a.feed AND b.booking_month = a.booking_month) AS percent_complete
FROM counts a
