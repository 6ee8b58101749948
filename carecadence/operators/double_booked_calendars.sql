-- model: engagement_model
, schedule AS (
    SELECT l.chain_id, l.booking_id, d.calendar_id, d.doctor_id, d.patient_id, l.created_at, d.start_at,
        coalesce(d.end_at, d.start_at + to_minutes(d.duration)) AS end_at, d.service, d.source, d.booked_by, d.canceled_at
    FROM latest l
    JOIN (
        SELECT * FROM (SELECT * FROM bookings UNION ALL SELECT * FROM external_bookings)
        QUALIFY row_number() OVER (
            PARTITION BY id
            ORDER BY loaded_at DESC, calendar_id DESC NULLS LAST, doctor_id DESC NULLS LAST, patient_id DESC NULLS LAST,
                start_at DESC NULLS LAST, end_at DESC NULLS LAST, service DESC NULLS LAST, source DESC NULLS LAST,
                booked_by DESC NULLS LAST, canceled_at DESC NULLS LAST, duration DESC NULLS LAST
        ) = 1
    ) d ON d.id = l.booking_id
),
-- Between two neighbouring borders of a calendar's day the number of appointments stays the same.
parts AS (
    SELECT calendar_id, CAST(d AS DATE) AS day, greatest(start_at, d) AS s, least(end_at, d + INTERVAL 1 DAY) AS e
    FROM (
        SELECT *, unnest(generate_series(date_trunc('day', start_at), end_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
        FROM schedule
        WHERE canceled_at IS NULL AND calendar_id IS NOT NULL AND start_at < end_at
    )
),
stretches AS (
    SELECT calendar_id, day, moment, lead(moment) OVER (PARTITION BY calendar_id, day ORDER BY moment) AS until
    FROM (SELECT calendar_id, day, s AS moment FROM parts UNION SELECT calendar_id, day, e FROM parts)
),
covered AS (
    SELECT t.calendar_id, t.day, t.moment, t.until, count(*) AS n
    FROM stretches t
    JOIN parts p ON p.calendar_id = t.calendar_id AND p.day = t.day AND p.s <= t.moment AND p.e >= t.until
    GROUP BY ALL
)
SELECT calendar_id, day, sum(epoch(until) - epoch(moment)) / 60 AS double_booked_minutes, max(n) AS peak_appointments
FROM covered
WHERE n > 1
GROUP BY ALL
