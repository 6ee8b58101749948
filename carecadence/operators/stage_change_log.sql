-- Staged change log.
SELECT original_booking_id, booking_id FROM booking_change_log
