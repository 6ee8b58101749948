-- model: engagement_model
SELECT booking_month, lower(trim(source)) AS channel, count(*) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY booking_month) * 100 AS percent_of_month,
    count(*) FILTER (WHERE source = 'Mobile App') AS exact_mobile_bookings,
    count(*) FILTER (WHERE lower(trim(source)) = 'mobile app' AND source <> 'Mobile App') AS missed_mobile_bookings
FROM patient_scope
GROUP BY booking_month, lower(trim(source))
