-- Booking events referring to unknown doctors, patients or calendars.
WITH f AS (SELECT id, doctor_id, patient_id, calendar_id FROM bookings UNION ALL
           SELECT id, doctor_id, patient_id, calendar_id FROM external_bookings)
SELECT DISTINCT id, 'doctor_id' AS column_name, doctor_id AS value FROM f
WHERE doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors d WHERE d.id = f.doctor_id)
UNION
SELECT DISTINCT id, 'patient_id', patient_id FROM f
WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = f.patient_id)
UNION
SELECT DISTINCT id, 'calendar_id', calendar_id FROM f
WHERE calendar_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendars c WHERE c.id = f.calendar_id)
