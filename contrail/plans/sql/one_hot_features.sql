-- Sparse one-hot and numeric entries per distinct FlightId.
WITH d AS (SELECT DISTINCT ON (FlightId) * FROM delay_features)
SELECT FlightId, 'Carrier=' || Carrier AS feature, 1.0::DOUBLE AS value FROM d WHERE Carrier IS NOT NULL
UNION ALL SELECT FlightId, 'Dest=' || Dest AS feature, 1.0::DOUBLE AS value FROM d WHERE Dest IS NOT NULL
UNION ALL SELECT FlightId, 'FlightNum=' || FlightNum AS feature, 1.0::DOUBLE AS value FROM d WHERE FlightNum IS NOT NULL
UNION ALL SELECT FlightId, 'Origin=' || Origin AS feature, 1.0::DOUBLE AS value FROM d WHERE Origin IS NOT NULL
UNION ALL SELECT FlightId, 'CRSArrTime' AS feature, CAST(CAST(floor(epoch(CRSArrTime)) AS BIGINT) AS DOUBLE) AS value FROM d WHERE CAST(floor(epoch(CRSArrTime)) AS BIGINT) IS NOT NULL AND CAST(floor(epoch(CRSArrTime)) AS BIGINT) <> 0
UNION ALL SELECT FlightId, 'CRSDepTime' AS feature, CAST(CAST(floor(epoch(CRSDepTime)) AS BIGINT) AS DOUBLE) AS value FROM d WHERE CAST(floor(epoch(CRSDepTime)) AS BIGINT) IS NOT NULL AND CAST(floor(epoch(CRSDepTime)) AS BIGINT) <> 0
UNION ALL SELECT FlightId, 'DepDelay' AS feature, CAST(DepDelay AS DOUBLE) AS value FROM d WHERE DepDelay IS NOT NULL AND DepDelay <> 0
UNION ALL SELECT FlightId, 'Distance' AS feature, CAST(Distance AS DOUBLE) AS value FROM d WHERE Distance IS NOT NULL AND Distance <> 0
UNION ALL SELECT FlightId, 'DayOfMonth' AS feature, CAST(DayOfMonth AS DOUBLE) AS value FROM d WHERE DayOfMonth IS NOT NULL AND DayOfMonth <> 0
UNION ALL SELECT FlightId, 'DayOfWeek' AS feature, CAST(DayOfWeek AS DOUBLE) AS value FROM d WHERE DayOfWeek IS NOT NULL AND DayOfWeek <> 0
UNION ALL SELECT FlightId, 'DayOfYear' AS feature, CAST(DayOfYear AS DOUBLE) AS value FROM d WHERE DayOfYear IS NOT NULL AND DayOfYear <> 0
