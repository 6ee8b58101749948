-- model: engagement_model
SELECT booking_month, nb_of_engaged_doctors, nb_of_engaged_doctors_with_at_least_3_patients,
    nb_of_new_engaged_doctors, nb_of_new_engaged_doctors_with_1_new_patient,
    CASE WHEN nb_of_new_engaged_doctors <> 0
        THEN (CAST(nb_of_new_engaged_doctors_with_1_new_patient AS DOUBLE) / nb_of_new_engaged_doctors) * 100 END
        AS percent_of_new_engaged_doctors_with_1_new_patient,
    nb_of_new_engaged_doctors_with_2_new_patients,
    CASE WHEN nb_of_engaged_doctors <> 0
        THEN (CAST(nb_of_engaged_doctors_with_at_least_3_patients AS DOUBLE) / nb_of_engaged_doctors) * 100 END
        AS percent_of_engaged_doctors_with_at_least_3_patients
FROM mart_doctors
