-- One JSON document per month with Month, Year and total_flights.
WITH t AS (
  SELECT regexp_replace(Year, '^\s+|\s+$', '', 'g') AS y, regexp_replace(Month, '^\s+|\s+$', '', 'g') AS m
  FROM on_time
), c AS (
  SELECT CASE WHEN regexp_matches(y, '^[+-]?[0-9]+$') THEN TRY_CAST(y AS INTEGER) END AS Year,
         CASE WHEN regexp_matches(m, '^[+-]?[0-9]+$') THEN TRY_CAST(m AS INTEGER) END AS Month,
         count(*)::BIGINT AS total_flights
  FROM t GROUP BY 1, 2
)
SELECT Year, Month, json_object('Month', Month, 'Year', Year, 'total_flights', total_flights)::VARCHAR AS document
FROM c
