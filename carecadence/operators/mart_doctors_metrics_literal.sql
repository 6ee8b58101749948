-- model: engagement_model
, literal_engaged AS (
    -- A month with weekly rows whose full-week rows all pass; partial weeks pass, empty weeks are ignored.
    SELECT doctor_id, booking_month,
        bool_and(week_status <> 'full_week' OR (total_doctor_bookings >= 5 AND mobile_doctor_bookings >= 1)) AS is_engaged
    FROM weekly_with_status
    GROUP BY ALL
),
literal_first AS (
    SELECT doctor_id, booking_month,
        booking_month = min(booking_month) OVER (PARTITION BY doctor_id) AS is_first_engagement_month
    FROM literal_engaged WHERE is_engaged
),
literal_fact AS (
    SELECT g.doctor_id, g.booking_month,
        f.booking_month IS NOT NULL AS is_engaged,
        coalesce(f.is_first_engagement_month, false) AS is_first_engagement_month,
        coalesce(c.nb_of_unique_patients, 0) AS nb_of_unique_patients,
        coalesce(c.nb_of_new_patients, 0) AS nb_of_new_patients,
        coalesce(c.nb_of_new_patients_from_marketplace, 0) AS nb_of_new_patients_from_marketplace
    FROM doctor_grid g
    LEFT JOIN literal_first f USING (doctor_id, booking_month)
    LEFT JOIN doctor_counts c USING (doctor_id, booking_month)
),
literal_mart AS (
    SELECT booking_month,
        count(*) FILTER (WHERE is_engaged) AS nb_of_engaged_doctors,
        count(*) FILTER (WHERE is_engaged AND nb_of_unique_patients >= 3) AS nb_of_engaged_doctors_with_at_least_3_patients,
        count(*) FILTER (WHERE is_first_engagement_month) AS nb_of_new_engaged_doctors,
        count(*) FILTER (WHERE is_first_engagement_month AND nb_of_new_patients_from_marketplace >= 1)
            AS nb_of_new_engaged_doctors_with_1_new_patient,
        count(*) FILTER (WHERE is_first_engagement_month AND nb_of_new_patients >= 2)
            AS nb_of_new_engaged_doctors_with_2_new_patients
    FROM literal_fact
    GROUP BY booking_month
)
SELECT booking_month, nb_of_engaged_doctors, nb_of_engaged_doctors_with_at_least_3_patients,
    nb_of_new_engaged_doctors, nb_of_new_engaged_doctors_with_1_new_patient,
    CASE WHEN nb_of_new_engaged_doctors <> 0
        THEN (CAST(nb_of_new_engaged_doctors_with_1_new_patient AS DOUBLE) / nb_of_new_engaged_doctors) * 100 END
        AS percent_of_new_engaged_doctors_with_1_new_patient,
    nb_of_new_engaged_doctors_with_2_new_patients,
    CASE WHEN nb_of_engaged_doctors <> 0
        THEN (CAST(nb_of_engaged_doctors_with_at_least_3_patients AS DOUBLE) / nb_of_engaged_doctors) * 100 END
        AS percent_of_engaged_doctors_with_at_least_3_patients
FROM literal_mart
