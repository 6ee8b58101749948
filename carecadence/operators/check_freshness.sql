-- Marketplace feed freshness at 2025-02-08 00:00:00 against 24 hours.
SELECT 'bookings' AS source, max(loaded_at) AS max_loaded_at,
    CAST(epoch_us(TIMESTAMP '2025-02-08 00:00:00') - epoch_us(max(loaded_at)) AS DOUBLE) / 3600000000.0 AS age_hours,
    coalesce(CAST(epoch_us(TIMESTAMP '2025-02-08 00:00:00') - epoch_us(max(loaded_at)) AS DOUBLE) / 3600000000.0 <= 24, false) AS is_fresh
FROM bookings
