-- Regression layout: ArrDelay as label, scheduled times as Unix seconds, FlightDate dropped.
SELECT FlightId, ArrDelay AS label, CAST(floor(epoch(CRSArrTime)) AS BIGINT) AS CRSArrTime, CAST(floor(epoch(CRSDepTime)) AS BIGINT) AS CRSDepTime,
       DepDelay, Distance, Carrier, Dest, FlightNum, Origin, DayOfMonth, DayOfWeek, DayOfYear
FROM delay_features
