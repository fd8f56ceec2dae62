-- Training rows with ArrDelay, DepDelay, Distance and a parsable FlightDate (as its UTC date).
WITH t AS (SELECT * REPLACE (CAST(CASE WHEN regexp_matches(regexp_replace(FlightDate, '^\s+|\s+$', '', 'g'), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN timezone('UTC', TRY_CAST(regexp_replace(FlightDate, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)) ELSE TRY_CAST(regexp_replace(FlightDate, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS DATE) AS FlightDate) FROM delay_features)
SELECT FlightId, ArrDelay, CRSArrTime, CRSDepTime, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance, FlightDate, FlightNum, Origin FROM t
WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND FlightDate IS NOT NULL
