-- Flights matching Origin 'sfg', Carrier 'ZX' and FlightNum '3438', by FlightDate then score, first 15.
WITH d AS (SELECT *, list_filter(regexp_split_to_array(lower(Origin), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_Origin, list_filter(regexp_split_to_array(lower(Carrier), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_Carrier, list_filter(regexp_split_to_array(lower(FlightNum), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_FlightNum FROM on_time),
s AS (SELECT count(Origin) AS docs_Origin, avg(len(tk_Origin)) FILTER (WHERE Origin IS NOT NULL) AS avglen_Origin, count(*) FILTER (WHERE Origin IS NOT NULL AND list_contains(tk_Origin, 'sfg')) AS n0, count(Carrier) AS docs_Carrier, avg(len(tk_Carrier)) FILTER (WHERE Carrier IS NOT NULL) AS avglen_Carrier, count(*) FILTER (WHERE Carrier IS NOT NULL AND list_contains(tk_Carrier, 'zx')) AS n1, count(FlightNum) AS docs_FlightNum, avg(len(tk_FlightNum)) FILTER (WHERE FlightNum IS NOT NULL) AS avglen_FlightNum, count(*) FILTER (WHERE FlightNum IS NOT NULL AND list_contains(tk_FlightNum, '3438')) AS n2 FROM d),
x AS (SELECT d.*, s.*, len(list_filter(tk_Origin, lambda t: t = 'sfg')) AS tf0, len(list_filter(tk_Carrier, lambda t: t = 'zx')) AS tf1, len(list_filter(tk_FlightNum, lambda t: t = '3438')) AS tf2 FROM d, s WHERE coalesce(list_has_any(tk_Origin, ['sfg']), false) AND coalesce(list_has_any(tk_Carrier, ['zx']), false) AND coalesce(list_has_any(tk_FlightNum, ['3438']), false)),
sc AS (SELECT *, (CASE WHEN tf0 > 0 THEN ln(1 + (docs_Origin - n0 + 0.5)::DOUBLE / (n0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * len(tk_Origin) / avglen_Origin)) ELSE 0 END + CASE WHEN tf1 > 0 THEN ln(1 + (docs_Carrier - n1 + 0.5)::DOUBLE / (n1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * len(tk_Carrier) / avglen_Carrier)) ELSE 0 END + CASE WHEN tf2 > 0 THEN ln(1 + (docs_FlightNum - n2 + 0.5)::DOUBLE / (n2 + 0.5)) * tf2 * 2.2 / (tf2 + 1.2 * (0.25 + 0.75 * len(tk_FlightNum) / avglen_FlightNum)) ELSE 0 END)::DOUBLE AS score FROM x),
r AS (SELECT *, row_number() OVER (ORDER BY FlightDate, score DESC, FlightId)::INTEGER AS position, (count(*) OVER ())::BIGINT AS total FROM sc)
SELECT position, total, score, FlightId, Carrier, FlightDate, FlightNum, Origin, Dest, TailNum FROM r WHERE position >= 1 AND position <= 15
