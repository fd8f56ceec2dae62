-- The histories of the first 4,898 tails in TailNum order, null first.
SELECT TailNum,
       list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, 'Origin': Origin,
             'Dest': Dest, 'TailNum': TailNum}
            ORDER BY FlightNum NULLS FIRST, FlightDate NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST,
                     Carrier NULLS FIRST) AS Flights
FROM on_time GROUP BY TailNum
ORDER BY TailNum NULLS FIRST LIMIT 4898
