-- Aircraft matching Manufacturer 'nordwing' and EngineManufacturer 'turbovant', by Owner then score, positions 6 to 10.
WITH d AS (SELECT *, list_filter(regexp_split_to_array(lower(Manufacturer), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_Manufacturer, list_filter(regexp_split_to_array(lower(EngineManufacturer), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_EngineManufacturer FROM aircraft),
s AS (SELECT count(Manufacturer) AS docs_Manufacturer, avg(len(tk_Manufacturer)) FILTER (WHERE Manufacturer IS NOT NULL) AS avglen_Manufacturer, count(*) FILTER (WHERE Manufacturer IS NOT NULL AND list_contains(tk_Manufacturer, 'nordwing')) AS n0, count(EngineManufacturer) AS docs_EngineManufacturer, avg(len(tk_EngineManufacturer)) FILTER (WHERE EngineManufacturer IS NOT NULL) AS avglen_EngineManufacturer, count(*) FILTER (WHERE EngineManufacturer IS NOT NULL AND list_contains(tk_EngineManufacturer, 'turbovant')) AS n1 FROM d),
x AS (SELECT d.*, s.*, len(list_filter(tk_Manufacturer, lambda t: t = 'nordwing')) AS tf0, len(list_filter(tk_EngineManufacturer, lambda t: t = 'turbovant')) AS tf1 FROM d, s WHERE coalesce(list_has_any(tk_Manufacturer, ['nordwing']), false) AND coalesce(list_has_any(tk_EngineManufacturer, ['turbovant']), false)),
sc AS (SELECT *, (CASE WHEN tf0 > 0 THEN ln(1 + (docs_Manufacturer - n0 + 0.5)::DOUBLE / (n0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * len(tk_Manufacturer) / avglen_Manufacturer)) ELSE 0 END + CASE WHEN tf1 > 0 THEN ln(1 + (docs_EngineManufacturer - n1 + 0.5)::DOUBLE / (n1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * len(tk_EngineManufacturer) / avglen_EngineManufacturer)) ELSE 0 END)::DOUBLE AS score FROM x),
r AS (SELECT *, row_number() OVER (ORDER BY Owner NULLS LAST, score DESC, TailNum, SerialNumber)::INTEGER AS position, (count(*) OVER ())::BIGINT AS total FROM sc)
SELECT position, total, score, TailNum, Owner, Manufacturer, EngineManufacturer, SerialNumber FROM r WHERE position >= 6 AND position <= 10
