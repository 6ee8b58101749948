-- Raw booking rows breaking the fact's declared rules, one row per row and rule.
WITH f AS (
    SELECT 'bookings' AS feed, * FROM bookings
    UNION ALL
    SELECT 'external_bookings' AS feed, * FROM external_bookings
),
repeated AS (
    SELECT id FROM f GROUP BY id HAVING count(DISTINCT (calendar_id, patient_id, doctor_id, created_at, start_at, end_at, duration, service, source, canceled_at, status, booked_by)) > 1
)
SELECT feed, id, loaded_at, 'repeated_id' AS rule FROM f WHERE id IN (SELECT id FROM repeated)
UNION ALL
SELECT feed, id, loaded_at, 'unknown_doctor' FROM f
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT id FROM doctors WHERE id IS NOT NULL)
UNION ALL
SELECT feed, id, loaded_at, 'unknown_patient' FROM f
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
UNION ALL
SELECT feed, id, loaded_at, 'unknown_calendar' FROM f
WHERE calendar_id IS NOT NULL AND calendar_id NOT IN (SELECT id FROM calendars WHERE id IS NOT NULL)
UNION ALL
SELECT feed, id, loaded_at, 'booked_by_not_accepted' FROM f
WHERE booked_by IS NOT NULL AND booked_by NOT IN ('Patient', 'Doctor', 'Secretary')
