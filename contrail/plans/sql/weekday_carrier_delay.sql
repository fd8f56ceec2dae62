-- Mean non-null CarrierDelay per strictly parsed DayOfWeek.
WITH t AS (SELECT regexp_replace(DayOfWeek, '^\s+|\s+$', '', 'g') AS d, CarrierDelay FROM on_time)
SELECT CASE WHEN regexp_matches(d, '^[+-]?[0-9]+$') THEN TRY_CAST(d AS INTEGER) END AS DayOfWeek,
       avg(CarrierDelay) AS AvgCarrierDelay
FROM t GROUP BY 1
