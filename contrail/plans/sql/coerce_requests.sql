-- Typed form fields of each distinct request; unparsable values are null.
WITH r AS (SELECT DISTINCT * FROM delay_requests), t AS (SELECT *, regexp_replace(FlightDate, '^\s+|\s+$', '', 'g') AS fd FROM r)
SELECT request_id, submitted_at, form, Carrier,
       CASE WHEN regexp_matches(fd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(fd AS DATE) END AS FlightDate,
       Origin, Dest, FlightNum, CASE WHEN regexp_matches(regexp_replace(DepDelay, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(DepDelay, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS DepDelay
FROM t
