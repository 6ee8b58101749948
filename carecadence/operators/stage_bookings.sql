-- Staged marketplace bookings.
SELECT id AS booking_id, calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration,
    service, source, canceled_at, status, booked_by
FROM bookings
