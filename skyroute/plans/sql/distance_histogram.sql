WITH pos AS (SELECT distance_km AS v FROM route_distances WHERE distance_km > 0),
raw_bounds AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n FROM pos),
bounds AS (
  SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM raw_bounds WHERE n > 0
),
frame AS (
  SELECT CAST(b.i AS INTEGER) AS bin, lo + b.i * ((hi - lo) / 50) AS lower_km,
         lo + (b.i + 1) * ((hi - lo) / 50) AS upper_km, hi
  FROM bounds, range(50) AS b(i)
)
SELECT f.bin, f.lower_km, f.upper_km,
       CAST((SELECT count(*) FROM pos WHERE (pos.v >= f.lower_km AND pos.v < f.upper_km)
             OR (f.bin = 49 AND pos.v >= f.lower_km)) AS BIGINT) AS routes
FROM frame f
