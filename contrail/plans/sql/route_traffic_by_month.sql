-- Each flight once, per route and month, beside the flights of the same month a year before.
WITH f AS (SELECT DISTINCT ON (FlightId) * FROM on_time),
m AS (SELECT Origin, Dest, CAST(date_trunc('month', FlightDate) AS DATE) AS month, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay FROM f GROUP BY ALL)
SELECT m.*, b.flights AS flights_year_before
FROM m LEFT JOIN m b ON b.Origin = m.Origin AND b.Dest = m.Dest AND b.month + INTERVAL 1 YEAR = m.month
