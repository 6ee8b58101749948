-- Practice-software doctor ids without a doctor row.
SELECT doctor_id AS value, count(*) AS rows FROM external_bookings
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT id FROM doctors WHERE id IS NOT NULL)
GROUP BY doctor_id
