-- Reference model of the booking engagement build in DuckDB SQL, used by the tests to check the
-- Spark plans. It is written the plain way: a day-level date spine, a month grid range-joined to
-- each entity, and row-by-row windows. Run parameters: reporting date 2025-01-15, spine from
-- 2015-01-01 up to (excluding) 2025-07-15, rebooking gap 30 days, five doctor-made bookings and
-- one Mobile App booking per full week.
spine_days AS (
    SELECT CAST(range AS DATE) AS date_day
    FROM range(DATE '2015-01-01', DATE '2025-07-15', INTERVAL 1 DAY)
),
dates AS (
    SELECT
        date_day,
        CAST(date_trunc('month', date_day) AS DATE) AS year_month,
        CAST(weekofyear(date_day) AS INTEGER) AS week_of_year,
        CASE
            WHEN count(*) OVER (PARTITION BY date_trunc('month', date_day), weekofyear(date_day)) = 7
                THEN 'full_week'
            ELSE 'partial_week'
        END AS week_status
    FROM spine_days
),
month_weeks AS (
    SELECT DISTINCT year_month AS booking_month, week_of_year, week_status FROM dates
),
spine_months AS (
    SELECT DISTINCT year_month AS booking_month FROM dates
),
feed_events AS (
    SELECT id AS booking_id, calendar_id, doctor_id, patient_id, created_at, status, source, booked_by, canceled_at
    FROM bookings
    UNION
    SELECT id AS booking_id, calendar_id, doctor_id, patient_id, created_at, status, source, booked_by, canceled_at
    FROM external_bookings
),
fact AS (
    SELECT DISTINCT
        l.original_booking_id, e.booking_id, e.calendar_id, e.doctor_id, e.patient_id, e.created_at,
        e.status, e.source, e.booked_by, e.canceled_at
    FROM feed_events e
    LEFT JOIN booking_change_log l ON l.booking_id = e.booking_id
),
latest AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT
            f.*,
            coalesce(f.original_booking_id, f.booking_id) AS chain_id,
            row_number() OVER (
                PARTITION BY coalesce(f.original_booking_id, f.booking_id)
                ORDER BY created_at DESC NULLS LAST, booking_id DESC, canceled_at DESC NULLS LAST,
                    status DESC NULLS LAST, booked_by DESC NULLS LAST, source DESC NULLS LAST,
                    patient_id DESC NULLS LAST, doctor_id DESC NULLS LAST, calendar_id DESC NULLS LAST
            ) AS rn
        FROM fact f
    )
    WHERE rn = 1
),
active AS (
    SELECT * FROM latest WHERE canceled_at IS NULL
),
doctor_created AS (
    SELECT id AS doctor_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS created_month
    FROM doctors GROUP BY id
),
patient_created AS (
    SELECT id AS patient_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS created_month
    FROM patients GROUP BY id
),
doctor_scope AS (
    SELECT a.chain_id, a.booking_id, a.doctor_id, a.patient_id, a.created_at, a.source, a.booked_by,
        CAST(date_trunc('month', a.created_at) AS DATE) AS booking_month
    FROM active a
    JOIN doctor_created c ON c.doctor_id = a.doctor_id
    WHERE a.created_at IS NOT NULL
        AND CAST(a.created_at AS DATE) >= c.created_month
        AND CAST(a.created_at AS DATE) >= DATE '2015-01-01'
        AND CAST(a.created_at AS DATE) < DATE '2025-07-15'
),
patient_scope AS (
    SELECT a.chain_id, a.booking_id, a.doctor_id, a.patient_id, a.created_at, a.source, a.booked_by,
        CAST(date_trunc('month', a.created_at) AS DATE) AS booking_month
    FROM latest a
    JOIN patient_created c ON c.patient_id = a.patient_id
    WHERE lower(a.booked_by) = 'patient'
        AND a.created_at IS NOT NULL
        AND CAST(a.created_at AS DATE) >= c.created_month
        AND CAST(a.created_at AS DATE) >= DATE '2015-01-01'
        AND CAST(a.created_at AS DATE) < DATE '2025-07-15'
),
doctor_grid AS (
    SELECT c.doctor_id, m.booking_month
    FROM doctor_created c
    JOIN spine_months m ON m.booking_month >= greatest(c.created_month, DATE '2015-01-01')
),
patient_grid AS (
    SELECT c.patient_id, m.booking_month
    FROM patient_created c
    JOIN spine_months m ON m.booking_month >= greatest(c.created_month, DATE '2015-01-01')
),
first_visit AS (
    SELECT s.*,
        row_number() OVER (
            PARTITION BY patient_id, doctor_id ORDER BY created_at, booking_id, chain_id
        ) = 1 AS is_first_visit
    FROM doctor_scope s
),
weekly AS (
    SELECT s.doctor_id, s.booking_month, CAST(weekofyear(CAST(s.created_at AS DATE)) AS INTEGER) AS week_of_year,
        count(*) AS total_doctor_bookings,
        count(*) FILTER (WHERE s.source = 'Mobile App') AS mobile_doctor_bookings
    FROM doctor_scope s
    WHERE lower(s.booked_by) = 'doctor'
    GROUP BY ALL
),
weekly_with_status AS (
    SELECT w.doctor_id, w.booking_month, w.week_of_year, mw.week_status,
        w.total_doctor_bookings, w.mobile_doctor_bookings
    FROM weekly w
    JOIN month_weeks mw ON mw.booking_month = w.booking_month AND mw.week_of_year = w.week_of_year
),
engaged_months AS (
    SELECT g.doctor_id, g.booking_month,
        bool_and(coalesce(w.total_doctor_bookings, 0) >= 5 AND coalesce(w.mobile_doctor_bookings, 0) >= 1) AS all_pass
    FROM doctor_grid g
    JOIN month_weeks mw ON mw.booking_month = g.booking_month AND mw.week_status = 'full_week'
    LEFT JOIN weekly w
        ON w.doctor_id = g.doctor_id AND w.booking_month = g.booking_month AND w.week_of_year = mw.week_of_year
    GROUP BY ALL
),
doctor_engaged AS (
    SELECT g.doctor_id, g.booking_month, coalesce(e.all_pass, false) AS is_engaged
    FROM doctor_grid g
    LEFT JOIN engaged_months e USING (doctor_id, booking_month)
),
first_engaged AS (
    SELECT doctor_id, booking_month,
        min(booking_month) OVER (PARTITION BY doctor_id) AS first_engagement_month,
        booking_month = min(booking_month) OVER (PARTITION BY doctor_id) AS is_first_engagement_month
    FROM doctor_engaged
    WHERE is_engaged
),
doctor_counts AS (
    SELECT doctor_id, booking_month,
        count(DISTINCT patient_id) AS nb_of_unique_patients,
        count(DISTINCT patient_id) FILTER (WHERE is_first_visit) AS nb_of_new_patients,
        count(DISTINCT patient_id) FILTER (WHERE is_first_visit AND lower(booked_by) = 'patient')
            AS nb_of_new_patients_from_marketplace,
        count(*) AS total_bookings,
        count(*) FILTER (WHERE lower(booked_by) = 'patient') AS total_patient_bookings,
        count(*) FILTER (WHERE lower(booked_by) = 'doctor') AS total_doctor_bookings
    FROM first_visit
    GROUP BY ALL
),
fact_doctors AS (
    SELECT g.doctor_id, g.booking_month,
        f.booking_month IS NOT NULL AS is_engaged,
        coalesce(f.is_first_engagement_month, false) AS is_first_engagement_month,
        f.first_engagement_month,
        coalesce(c.nb_of_new_patients_from_marketplace, 0) AS nb_of_new_patients_from_marketplace,
        coalesce(c.nb_of_new_patients, 0) AS nb_of_new_patients,
        coalesce(c.nb_of_unique_patients, 0) AS nb_of_unique_patients,
        coalesce(c.total_bookings, 0) AS total_bookings,
        coalesce(c.total_patient_bookings, 0) AS total_patient_bookings,
        coalesce(c.total_doctor_bookings, 0) AS total_doctor_bookings
    FROM doctor_grid g
    LEFT JOIN first_engaged f USING (doctor_id, booking_month)
    LEFT JOIN doctor_counts c USING (doctor_id, booking_month)
),
next_month AS (
    SELECT a.doctor_id, a.booking_month,
        b.nb_of_new_patients_from_marketplace AS next_nb_of_new_patients_from_marketplace,
        b.nb_of_new_patients AS next_nb_of_new_patients
    FROM fact_doctors a
    LEFT JOIN fact_doctors b
        ON b.doctor_id = a.doctor_id AND b.booking_month = CAST(a.booking_month + INTERVAL 1 MONTH AS DATE)
),
mart_doctors AS (
    SELECT booking_month,
        count(*) FILTER (WHERE is_engaged) AS nb_of_engaged_doctors,
        count(*) FILTER (WHERE is_engaged AND nb_of_unique_patients >= 3) AS nb_of_engaged_doctors_with_at_least_3_patients,
        count(*) FILTER (WHERE is_first_engagement_month) AS nb_of_new_engaged_doctors,
        count(*) FILTER (WHERE is_first_engagement_month AND next_nb_of_new_patients_from_marketplace = 1)
            AS nb_of_new_engaged_doctors_with_1_new_patient,
        count(*) FILTER (WHERE is_first_engagement_month AND next_nb_of_new_patients = 2)
            AS nb_of_new_engaged_doctors_with_2_new_patients
    FROM fact_doctors JOIN next_month USING (doctor_id, booking_month)
    GROUP BY booking_month
),
rebooking_rows AS (
    SELECT s.*,
        lag(CAST(created_at AS DATE)) OVER (PARTITION BY patient_id ORDER BY created_at, booking_id, chain_id) AS previous_day
    FROM patient_scope s
),
flagged_rebooking AS (
    SELECT chain_id, booking_id, doctor_id, patient_id, created_at, source, booked_by, booking_month,
        coalesce(datediff('day', previous_day, CAST(created_at AS DATE)) <= 30, false) AS is_rebooking,
        previous_day IS NOT NULL AS has_previous
    FROM rebooking_rows
),
patient_activity AS (
    SELECT patient_id, booking_month,
        count(*) AS total_bookings,
        count(*) FILTER (WHERE source = 'Mobile App') AS mobile_bookings,
        bool_or(is_rebooking) AS is_rebooking,
        bool_or(has_previous) AS has_any_previous
    FROM flagged_rebooking
    GROUP BY ALL
),
patient_filled AS (
    SELECT g.patient_id, g.booking_month,
        coalesce(a.total_bookings, 0) AS total_bookings,
        coalesce(a.mobile_bookings, 0) AS mobile_bookings,
        coalesce(a.is_rebooking, false) AS is_rebooking,
        coalesce(a.has_any_previous, false) AS has_any_previous
    FROM patient_grid g
    LEFT JOIN patient_activity a USING (patient_id, booking_month)
),
fact_patients AS (
    SELECT patient_id, booking_month, is_rebooking, total_bookings, mobile_bookings,
        coalesce(
            total_bookings >= 2
            AND lag(total_bookings) OVER (PARTITION BY patient_id ORDER BY booking_month) >= 2
            AND mobile_bookings >= 1,
            false
        ) AS is_engaged,
        has_any_previous
    FROM patient_filled
),
mart_patients AS (
    SELECT booking_month,
        count(*) AS total_patients,
        CAST(sum(mobile_bookings) AS BIGINT) AS mobile_bookings,
        count(*) FILTER (WHERE is_rebooking) AS rebooking_patients,
        CAST(sum(total_bookings - mobile_bookings) AS BIGINT) AS other_bookings
    FROM fact_patients
    GROUP BY booking_month
)
