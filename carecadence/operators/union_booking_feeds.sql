-- Both staged feeds, duplicates kept.
SELECT id AS booking_id, calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration,
    service, source, canceled_at, status, booked_by
FROM bookings
UNION ALL
SELECT id, calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration,
    service, source, canceled_at, status, booked_by
FROM external_bookings
