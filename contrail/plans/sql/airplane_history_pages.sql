-- Each tail's legs in order, fifteen to a page.
WITH n AS (SELECT *, row_number() OVER w - 1 AS place, count(*) OVER (PARTITION BY TailNum) AS legs FROM on_time
           WINDOW w AS (PARTITION BY TailNum ORDER BY FlightNum, FlightDate, Origin, Dest, Carrier))
SELECT TailNum, CAST(place // 15 + 1 AS INTEGER) AS page, CAST((legs + 14) // 15 AS INTEGER) AS pages,
       list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, 'Origin': Origin, 'Dest': Dest, 'TailNum': TailNum} ORDER BY place) AS Flights
FROM n GROUP BY TailNum, place // 15, legs
