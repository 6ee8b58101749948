-- Staged patients.
SELECT id AS patient_id, firstname AS first_name, lastname AS last_name, datebirth AS date_of_birth,
    country AS country_code, address, phonenumber AS phone_number, email, created_at, updated_at
FROM patients
