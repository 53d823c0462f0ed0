-- Flights, cancellations and mean delays per origin airport.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM flight_lines WHERE NOT contains(line, 'AIRPORTCODE')
), f AS (
  SELECT file_name, byte_offset, line, string_split(line, ',') AS f FROM lines
), typed AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS day_of_week,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS day_of_month,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS arr_delay,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS dep_delay,
         f[7] AS origin, f[8] AS dest, f[9] AS carrier
  FROM f
)
SELECT origin, COUNT(*) AS n_flights, COUNT(*) FILTER (WHERE dep_delay IS NULL) AS n_cancelled, AVG(arr_delay) AS avg_arr_delay, AVG(dep_delay) AS avg_dep_delay FROM typed WHERE month IS NOT NULL AND day_of_week IS NOT NULL GROUP BY origin
