-- Each flown flight once, with day parts from its date.
SELECT DISTINCT ON (FlightId) FlightId, ArrDelay, CRSArrTime, CRSDepTime, Carrier, CAST(day(FlightDate) AS INTEGER) AS DayOfMonth,
       CAST(isodow(FlightDate) AS INTEGER) AS DayOfWeek, CAST(dayofyear(FlightDate) AS INTEGER) AS DayOfYear, DepDelay, Dest, Distance, FlightDate, FlightNum, Origin
FROM on_time WHERE Cancelled = 0
