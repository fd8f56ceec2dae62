-- Null count of each training column that has nulls.
WITH c AS (SELECT (count(*) - count(FlightId))::BIGINT AS FlightId, (count(*) - count(ArrDelay))::BIGINT AS ArrDelay, (count(*) - count(CRSArrTime))::BIGINT AS CRSArrTime, (count(*) - count(CRSDepTime))::BIGINT AS CRSDepTime, (count(*) - count(Carrier))::BIGINT AS Carrier, (count(*) - count(DayOfMonth))::BIGINT AS DayOfMonth, (count(*) - count(DayOfWeek))::BIGINT AS DayOfWeek, (count(*) - count(DayOfYear))::BIGINT AS DayOfYear, (count(*) - count(DepDelay))::BIGINT AS DepDelay, (count(*) - count(Dest))::BIGINT AS Dest, (count(*) - count(Distance))::BIGINT AS Distance, (count(*) - count(FlightDate))::BIGINT AS FlightDate, (count(*) - count(FlightNum))::BIGINT AS FlightNum, (count(*) - count(Origin))::BIGINT AS Origin FROM delay_features)
SELECT "column", null_count FROM c UNPIVOT (null_count FOR "column" IN (FlightId, ArrDelay, CRSArrTime, CRSDepTime, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance, FlightDate, FlightNum, Origin)) WHERE null_count > 0
