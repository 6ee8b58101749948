-- model: engagement_model
SELECT 'dates' AS relation, count(*) AS row_count FROM dates
UNION ALL SELECT 'dim_doctors', count(*) FROM doctors
UNION ALL SELECT 'dim_patients', count(*) FROM patients
UNION ALL SELECT 'dim_addresses', count(*) FROM addresses
UNION ALL SELECT 'dim_calendars', count(*) FROM calendars
UNION ALL SELECT 'fact_bookings', count(*) FROM fact
UNION ALL SELECT 'fact_doctors_engagement', count(*) FROM fact_doctors
UNION ALL SELECT 'fact_patients_engagement', count(*) FROM fact_patients
UNION ALL SELECT 'mart_doctors_metrics_monthly', count(*) FROM mart_doctors
UNION ALL SELECT 'mart_patients_metrics_monthly', count(*) FROM mart_patients
