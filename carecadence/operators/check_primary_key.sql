-- Doctor ids that are NULL or repeated.
SELECT id AS key_value, count(*) AS rows FROM doctors GROUP BY id HAVING id IS NULL OR count(*) > 1
