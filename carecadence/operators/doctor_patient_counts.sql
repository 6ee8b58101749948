-- model: engagement_model
SELECT doctor_id, booking_month, nb_of_unique_patients, nb_of_new_patients,
    nb_of_new_patients_from_marketplace
FROM doctor_counts
