WITH versions AS (
    SELECT id AS doctor_id, firstname AS first_name, lastname AS last_name, phonenumber AS phone_number, profile_url,
        email, city, specializations, created_at, updated_at
    FROM doctors
    QUALIFY row_number() OVER (
        PARTITION BY id, updated_at
        ORDER BY firstname DESC NULLS LAST, lastname DESC NULLS LAST, phonenumber DESC NULLS LAST, profile_url DESC NULLS LAST,
            email DESC NULLS LAST, city DESC NULLS LAST, specializations DESC NULLS LAST, created_at DESC NULLS LAST
    ) = 1
)
SELECT *, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY doctor_id ORDER BY updated_at NULLS FIRST) AS valid_to,
    row_number() OVER (PARTITION BY doctor_id ORDER BY updated_at DESC NULLS LAST) = 1 AS is_current
FROM versions
