-- Flights matching Dest 'eaw' on 2016-01-02, by date, departure, carrier, number, then score, first 15.
WITH d AS (SELECT *, list_filter(regexp_split_to_array(lower(Dest), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_Dest FROM on_time),
s AS (SELECT count(Dest) AS docs_Dest, avg(len(tk_Dest)) FILTER (WHERE Dest IS NOT NULL) AS avglen_Dest, count(*) FILTER (WHERE Dest IS NOT NULL AND list_contains(tk_Dest, 'eaw')) AS n0 FROM d),
x AS (SELECT d.*, s.*, len(list_filter(tk_Dest, lambda t: t = 'eaw')) AS tf0 FROM d, s WHERE coalesce(list_has_any(tk_Dest, ['eaw']), false) AND FlightDate = DATE '2016-01-02'),
sc AS (SELECT *, (CASE WHEN tf0 > 0 THEN ln(1 + (docs_Dest - n0 + 0.5)::DOUBLE / (n0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * len(tk_Dest) / avglen_Dest)) ELSE 0 END + CASE WHEN FlightDate = DATE '2016-01-02' THEN 1.0 ELSE 0 END)::DOUBLE AS score FROM x),
r AS (SELECT *, row_number() OVER (ORDER BY FlightDate, DepTime NULLS LAST, Carrier, FlightNum, score DESC, FlightId)::INTEGER AS position, (count(*) OVER ())::BIGINT AS total FROM sc)
SELECT position, total, score, FlightId, Carrier, FlightDate, FlightNum, Origin, Dest, DepTime FROM r WHERE position >= 1 AND position <= 15
