-- Roster people with a null field: the first null field in record order.
SELECT person_no,
       CASE WHEN first IS NULL THEN 'first' WHEN last IS NULL THEN 'last' ELSE 'age' END AS reason
FROM person_roster
WHERE first IS NULL OR last IS NULL OR age IS NULL
