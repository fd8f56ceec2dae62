-- First page of 15 SFG to EAW flights on 2016-01-02 by DepTime, ArrTime (nulls last), FlightId.
WITH m AS (
  SELECT *, row_number() OVER (ORDER BY DepTime NULLS LAST, ArrTime NULLS LAST, FlightId)::INTEGER AS position,
         (count(*) OVER ())::BIGINT AS total
  FROM on_time WHERE Origin = 'SFG' AND Dest = 'EAW' AND FlightDate = DATE '2016-01-02'
)
SELECT position, total, FlightId, Carrier, FlightNum, FlightDate, Origin, Dest, TailNum, DepTime, ArrTime
FROM m WHERE position > 0 AND position <= 15
