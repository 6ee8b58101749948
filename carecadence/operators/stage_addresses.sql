-- Staged addresses.
SELECT address_id, facility_id, doctor_id, name, post_code, street, only_online FROM addresses
