-- Mean non-null distance per directed route.
SELECT Origin, Dest, avg(Distance) AS Distance FROM on_time GROUP BY Origin, Dest
