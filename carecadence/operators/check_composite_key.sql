-- Change-log pairs that repeat or hold a NULL.
SELECT original_booking_id, booking_id, count(*) AS rows FROM booking_change_log
GROUP BY ALL HAVING original_booking_id IS NULL OR booking_id IS NULL OR count(*) > 1
