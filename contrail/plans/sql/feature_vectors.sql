-- Ten-slot feature vectors with the vocabulary of all rows; unknown or null categories take index n.
WITH s AS (
  SELECT 'Carrier' AS "column", Carrier AS value FROM delay_features
  UNION ALL SELECT 'DayOfMonth', CAST(DayOfMonth AS VARCHAR) FROM delay_features
  UNION ALL SELECT 'DayOfWeek', CAST(DayOfWeek AS VARCHAR) FROM delay_features
  UNION ALL SELECT 'DayOfYear', CAST(DayOfYear AS VARCHAR) FROM delay_features
  UNION ALL SELECT 'Origin', Origin FROM delay_features
  UNION ALL SELECT 'Dest', Dest FROM delay_features
  UNION ALL SELECT 'Route', Origin || '-' || Dest FROM delay_features
), c AS (SELECT "column", value, count(*)::BIGINT AS frequency FROM s WHERE value IS NOT NULL GROUP BY 1, 2),
v AS (SELECT "column", value, frequency,
             (row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value) - 1)::INTEGER AS index FROM c),
sizes AS (SELECT "column", count(*) AS n FROM v GROUP BY 1),
f AS (SELECT *, Origin || '-' || Dest AS Route FROM delay_features WHERE DepDelay IS NOT NULL AND Distance IS NOT NULL)
SELECT f.FlightId, [f.DepDelay, f.Distance, coalesce(v0.index, (SELECT n FROM sizes WHERE "column" = 'Carrier'))::DOUBLE, coalesce(v1.index, (SELECT n FROM sizes WHERE "column" = 'DayOfMonth'))::DOUBLE, coalesce(v2.index, (SELECT n FROM sizes WHERE "column" = 'DayOfWeek'))::DOUBLE, coalesce(v3.index, (SELECT n FROM sizes WHERE "column" = 'DayOfYear'))::DOUBLE, coalesce(v4.index, (SELECT n FROM sizes WHERE "column" = 'Origin'))::DOUBLE, coalesce(v4.index, (SELECT n FROM sizes WHERE "column" = 'Origin'))::DOUBLE, coalesce(v5.index, (SELECT n FROM sizes WHERE "column" = 'Dest'))::DOUBLE, coalesce(v6.index, (SELECT n FROM sizes WHERE "column" = 'Route'))::DOUBLE] AS features,
       CASE WHEN f.ArrDelay < -15 THEN 0.0 WHEN f.ArrDelay < 0 THEN 1.0 WHEN f.ArrDelay < 30 THEN 2.0 WHEN f.ArrDelay >= 30 THEN 3.0 END::DOUBLE AS ArrDelayBucket
FROM f
LEFT JOIN v v0 ON v0."column" = 'Carrier' AND v0.value = f.Carrier
LEFT JOIN v v1 ON v1."column" = 'DayOfMonth' AND v1.value = CAST(f.DayOfMonth AS VARCHAR)
LEFT JOIN v v2 ON v2."column" = 'DayOfWeek' AND v2.value = CAST(f.DayOfWeek AS VARCHAR)
LEFT JOIN v v3 ON v3."column" = 'DayOfYear' AND v3.value = CAST(f.DayOfYear AS VARCHAR)
LEFT JOIN v v4 ON v4."column" = 'Origin' AND v4.value = f.Origin
LEFT JOIN v v5 ON v5."column" = 'Dest' AND v5.value = f.Dest
LEFT JOIN v v6 ON v6."column" = 'Route' AND v6.value = f.Route
