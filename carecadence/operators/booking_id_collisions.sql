-- Ids used by both feeds or delivered with differing content.
SELECT id, count(DISTINCT feed) > 1 AS in_both_feeds,
    count(DISTINCT (calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration, service, source, canceled_at, status, booked_by)) AS variants
FROM (
    SELECT 'bookings' AS feed, * FROM bookings
    UNION ALL
    SELECT 'external_bookings' AS feed, * FROM external_bookings
)
GROUP BY id
HAVING count(DISTINCT feed) > 1 OR count(DISTINCT (calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration, service, source, canceled_at, status, booked_by)) > 1
