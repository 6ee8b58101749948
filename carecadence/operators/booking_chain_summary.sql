-- model: engagement_model
SELECT f.chain_id, f.events, f.first_created_at, f.last_created_at,
    l.booking_id AS latest_booking_id, l.status AS latest_status, l.canceled_at IS NOT NULL AS is_canceled,
    f.is_logged
FROM (
    SELECT coalesce(original_booking_id, booking_id) AS chain_id,
        count(DISTINCT booking_id) AS events,
        min(created_at) AS first_created_at,
        max(created_at) AS last_created_at,
        bool_or(original_booking_id IS NOT NULL) AS is_logged
    FROM fact GROUP BY 1
) f
JOIN latest l USING (chain_id)
