-- The marketplace feed with its declared columns.
SELECT id, calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration, service, source, canceled_at, status, booked_by, loaded_at FROM bookings
