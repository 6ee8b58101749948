-- model: engagement_model
, history AS (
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
),
matched AS (
    SELECT l.chain_id, l.booking_id, l.doctor_id, l.created_at, h.valid_from, h.city, h.specializations,
        CASE WHEN h.doctor_id IS NOT NULL THEN h.valid_from IS NULL OR h.valid_from <= l.created_at END AS is_record_of_time
    FROM latest l
    LEFT JOIN history h ON h.doctor_id = l.doctor_id AND l.created_at IS NOT NULL
)
-- The newest version that is not younger than the booking, else the oldest one.
SELECT * FROM matched
QUALIFY row_number() OVER (
    PARTITION BY chain_id
    ORDER BY is_record_of_time DESC NULLS LAST,
        CASE WHEN is_record_of_time THEN valid_from END DESC NULLS LAST, valid_from
) = 1
