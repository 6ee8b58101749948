-- Feed events missing from the log, and log rows naming unknown events.
WITH feed_ids AS (SELECT id FROM bookings UNION SELECT id FROM external_bookings)
SELECT id AS booking_id, 'not_logged' AS problem FROM feed_ids
WHERE id NOT IN (SELECT booking_id FROM booking_change_log)
UNION
SELECT DISTINCT booking_id, 'unknown_event' FROM booking_change_log
WHERE booking_id NOT IN (SELECT id FROM feed_ids)
