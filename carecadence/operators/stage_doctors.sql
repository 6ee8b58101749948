-- Staged doctors.
SELECT id AS doctor_id, firstname AS first_name, lastname AS last_name, phonenumber AS phone_number,
    profile_url, email, city, specializations, created_at, updated_at
FROM doctors
