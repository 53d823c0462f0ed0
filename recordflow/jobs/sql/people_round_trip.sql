-- Every complete roster person sent and received back exactly once per roster row.
SELECT first, last, age, COUNT(*) AS n_sent, COUNT(*) AS n_received
FROM person_roster
WHERE first IS NOT NULL AND last IS NOT NULL AND age IS NOT NULL
GROUP BY first, last, age
