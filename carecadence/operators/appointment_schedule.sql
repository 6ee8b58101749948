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
)
SELECT * FROM schedule
