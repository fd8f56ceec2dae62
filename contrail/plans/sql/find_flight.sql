-- The first ZX 3438 flight of 2016-01-02 by CRSDepTime, Origin, FlightId.
SELECT FlightId, Carrier, FlightDate, FlightNum, Origin, Dest, TailNum, CRSDepTime, CRSArrTime, DepTime, ArrTime,
       DepDelay, ArrDelay, AirTime, Distance
FROM on_time
WHERE Carrier = 'ZX' AND FlightDate = DATE '2016-01-02' AND FlightNum = '3438'
ORDER BY CRSDepTime, Origin, FlightId LIMIT 1
