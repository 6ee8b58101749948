-- Staged calendars.
SELECT id AS calendar_id, address_id, doctor_id, status, slots, created_at, updated_at FROM calendars
