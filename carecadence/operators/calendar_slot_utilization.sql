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
templates AS (
    SELECT id AS calendar_id, CAST(t.weekday AS INTEGER) AS weekday, CAST(left(t."start", 2) AS INTEGER) * 60 + CAST(right(t."start", 2) AS INTEGER) AS a,
        CAST(left(t."end", 2) AS INTEGER) * 60 + CAST(right(t."end", 2) AS INTEGER) AS b, CAST(t.duration AS INTEGER) AS duration, t.service
    FROM (
        SELECT id, unnest(from_json(TRY_CAST(slots AS JSON), '[{"weekday":"VARCHAR","start":"VARCHAR","end":"VARCHAR","duration":"VARCHAR","service":"VARCHAR"}]')) AS t
        FROM calendars
    )
    WHERE t.weekday IS NOT NULL AND t."start" < t."end"
),
-- Minutes of the week, from Monday midnight, counted one by one; appointments begin and end at whole minutes.
offered AS (
    SELECT DISTINCT calendar_id, unnest(range((weekday - 1) * 1440 + a, (weekday - 1) * 1440 + b)) AS minute FROM templates
),
booked AS (
    SELECT DISTINCT calendar_id, CAST(date_trunc('week', moment) AS DATE) AS week_start,
        CAST(date_diff('minute', date_trunc('week', moment), moment) AS BIGINT) AS minute
    FROM (
        SELECT calendar_id, unnest(range(start_at, end_at, INTERVAL 1 MINUTE)) AS moment
        FROM schedule
        WHERE canceled_at IS NULL AND calendar_id IS NOT NULL AND start_at < end_at
    )
),
used AS (
    SELECT b.calendar_id, b.week_start, count(*) AS booked_minutes, count(o.minute) AS booked_offered_minutes
    FROM booked b LEFT JOIN offered o ON o.calendar_id = b.calendar_id AND o.minute = b.minute
    GROUP BY ALL
),
grid AS (
    SELECT id AS calendar_id, CAST(unnest(generate_series(
        date_trunc('week', greatest(coalesce(created_at, TIMESTAMP '2015-01-01'), TIMESTAMP '2015-01-01')),
        TIMESTAMP '2025-07-14', INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM calendars
),
capacity AS (SELECT calendar_id, count(*) AS offered_minutes FROM offered GROUP BY ALL)
SELECT g.calendar_id, g.week_start, CAST(coalesce(c.offered_minutes, 0) AS DOUBLE) AS offered_minutes,
    CAST(coalesce(u.booked_minutes, 0) AS DOUBLE) AS booked_minutes,
    CAST(coalesce(u.booked_offered_minutes, 0) AS DOUBLE) AS booked_offered_minutes,
    coalesce(u.booked_offered_minutes, 0) / c.offered_minutes * 100 AS utilization_percent
FROM grid g
LEFT JOIN capacity c ON c.calendar_id = g.calendar_id
LEFT JOIN used u ON u.calendar_id = g.calendar_id AND u.week_start = g.week_start
