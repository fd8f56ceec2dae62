-- One current result per UUID: latest written_at, then greatest prediction (nulls last).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY UUID ORDER BY written_at DESC NULLS LAST, prediction DESC NULLS LAST, Timestamp DESC NULLS LAST, Carrier DESC NULLS LAST, FlightDate DESC NULLS LAST, Origin DESC NULLS LAST, Dest DESC NULLS LAST, FlightNum DESC NULLS LAST, DepDelay DESC NULLS LAST, Distance DESC NULLS LAST, DayOfMonth DESC NULLS LAST, DayOfWeek DESC NULLS LAST, DayOfYear DESC NULLS LAST, Route DESC NULLS LAST) AS rn FROM prediction_results)
SELECT UUID, Timestamp, Carrier, FlightDate, Origin, Dest, FlightNum, DepDelay, Distance, DayOfMonth, DayOfWeek, DayOfYear, Route, prediction, written_at
FROM r WHERE rn = 1
