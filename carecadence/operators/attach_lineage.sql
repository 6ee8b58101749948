-- Feed rows left-joined to the change log, duplicates kept.
SELECT l.original_booking_id, f.id AS booking_id, f.calendar_id, f.doctor_id, f.patient_id, f.created_at,
    f.status, f.source, f.booked_by, f.canceled_at
FROM (SELECT * FROM bookings UNION ALL SELECT * FROM external_bookings) f
LEFT JOIN booking_change_log l ON l.booking_id = f.id
