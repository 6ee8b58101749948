-- Last delivery of each (feed, id) with its number of copies.
SELECT * EXCLUDE (rn) FROM (
    SELECT feed, id, calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration, service, source, canceled_at, status, booked_by, loaded_at,
        count(*) OVER (PARTITION BY feed, id) AS copies,
        row_number() OVER (
            PARTITION BY feed, id
            ORDER BY loaded_at DESC, calendar_id DESC NULLS LAST, patient_id DESC NULLS LAST,
                doctor_id DESC NULLS LAST, created_at DESC NULLS LAST, start_at DESC NULLS LAST,
                end_at DESC NULLS LAST, duration DESC NULLS LAST, service DESC NULLS LAST,
                source DESC NULLS LAST, canceled_at DESC NULLS LAST, status DESC NULLS LAST,
                booked_by DESC NULLS LAST
        ) AS rn
    FROM (
        SELECT 'bookings' AS feed, * FROM bookings
        UNION ALL
        SELECT 'external_bookings' AS feed, * FROM external_bookings
    )
)
WHERE rn = 1
