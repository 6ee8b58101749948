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
offers AS (
    SELECT t.calendar_id, d.date_day + to_minutes(minute) AS start_at, d.date_day + to_minutes(minute + duration) AS end_at, service, doctor_id
    FROM (SELECT *, unnest(range(a, b - duration + 1, duration)) AS minute FROM templates WHERE duration > 0) t
    JOIN calendars c ON c.id = t.calendar_id AND lower(c.status) = 'enable'
    JOIN spine_days d ON isodow(d.date_day) = t.weekday AND d.date_day >= DATE '2025-01-01' AND d.date_day < DATE '2025-07-01'
)
SELECT DISTINCT * FROM offers o
WHERE NOT EXISTS (
    SELECT 1 FROM schedule s
    WHERE s.calendar_id = o.calendar_id AND s.canceled_at IS NULL AND s.start_at < s.end_at
        AND s.start_at < o.end_at AND s.end_at > o.start_at
)
