WITH RECURSIVE contacts AS (
    SELECT id, datebirth, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, regexp_replace(phonenumber, '[^0-9]', '', 'g') AS digits
    FROM patients
),
held AS (
    SELECT id, datebirth, 'email ' || email AS contact FROM contacts WHERE email <> '' AND datebirth <> DATE '1900-01-01'
    UNION
    SELECT id, datebirth, 'phone ' || right(digits, 9) FROM contacts WHERE length(digits) >= 9 AND datebirth <> DATE '1900-01-01'
),
connected AS (
    SELECT id, id AS other FROM patients
    UNION
    SELECT c.id, b.id FROM connected c JOIN held a ON a.id = c.other JOIN held b ON b.datebirth = a.datebirth AND b.contact = a.contact
)
SELECT id AS patient_id, min(other) AS person_id, count(DISTINCT other) AS ids_of_person FROM connected GROUP BY id
