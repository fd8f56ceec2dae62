-- Route and four-class arrival delay label of every training row.
SELECT FlightId, CAST(CASE WHEN regexp_matches(regexp_replace(FlightDate, '^\s+|\s+$', '', 'g'), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN timezone('UTC', TRY_CAST(regexp_replace(FlightDate, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)) ELSE TRY_CAST(regexp_replace(FlightDate, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS DATE) AS FlightDate, Origin || '-' || Dest AS Route, ArrDelay,
       CASE WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0 WHEN ArrDelay < 30 THEN 2.0 WHEN ArrDelay >= 30 THEN 3.0 END::DOUBLE AS ArrDelayBucket
FROM delay_features
