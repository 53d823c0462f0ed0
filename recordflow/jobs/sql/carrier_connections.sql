-- The fewest flights of one carrier that lead from one airport to another.
WITH RECURSIVE fields AS (
  SELECT string_split(line, ',') AS f FROM flight_lines WHERE NOT contains(line, 'AIRPORTCODE')
), links AS (
  SELECT DISTINCT f[9] AS carrier, f[7] AS origin, f[8] AS dest FROM fields
  WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND f[7] <> '' AND f[8] <> '' AND f[9] <> ''
), ways (carrier, origin, dest, n_flights) USING KEY (carrier, origin, dest) AS (
  SELECT carrier, origin, dest, 1 FROM links
  UNION
  SELECT w.carrier, w.origin, l.dest, min(w.n_flights) + 1
  FROM ways w JOIN links l ON w.carrier = l.carrier AND w.dest = l.origin
  LEFT JOIN recurring.ways r
    ON r.carrier = w.carrier AND r.origin = w.origin AND r.dest = l.dest
  WHERE r.dest IS NULL
  GROUP BY ALL
)
SELECT carrier, origin, dest, n_flights FROM ways WHERE origin <> dest
