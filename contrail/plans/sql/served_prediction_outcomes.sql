-- How often each predicted delay class met each real one.
WITH p AS (SELECT DISTINCT * FROM prediction_results),
f AS (
  SELECT Carrier, FlightDate, FlightNum, Origin, Dest, ArrDelay FROM on_time
  QUALIFY row_number() OVER (PARTITION BY Carrier, FlightDate, FlightNum, Origin, Dest ORDER BY CRSDepTime, FlightId) = 1
)
SELECT prediction,
       CAST(CASE WHEN ArrDelay < -15 THEN 0 WHEN ArrDelay < 0 THEN 1 WHEN ArrDelay < 30 THEN 2 WHEN ArrDelay >= 30 THEN 3 END AS DOUBLE) AS actual,
       count(*) AS predictions
FROM p LEFT JOIN f USING (Carrier, FlightDate, FlightNum, Origin, Dest)
GROUP BY 1, 2
