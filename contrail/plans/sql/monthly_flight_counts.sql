-- Flights per (Year, Month); text that is not an optional sign and digits becomes a null key.
WITH t AS (
  SELECT regexp_replace(Year, '^\s+|\s+$', '', 'g') AS y, regexp_replace(Month, '^\s+|\s+$', '', 'g') AS m
  FROM on_time
)
SELECT CASE WHEN regexp_matches(m, '^[+-]?[0-9]+$') THEN TRY_CAST(m AS INTEGER) END AS Month,
       CASE WHEN regexp_matches(y, '^[+-]?[0-9]+$') THEN TRY_CAST(y AS INTEGER) END AS Year,
       count(*)::BIGINT AS total_flights
FROM t
GROUP BY 1, 2
