-- Aircraft matching Owner 'sundial airlines' and Manufacturer 'aviora', best five by BM25.
WITH d AS (SELECT *, list_filter(regexp_split_to_array(lower(Owner), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_Owner, list_filter(regexp_split_to_array(lower(Manufacturer), '[^\p{L}\p{Nd}]+'), lambda t: t <> '') AS tk_Manufacturer FROM aircraft),
s AS (SELECT count(Owner) AS docs_Owner, avg(len(tk_Owner)) FILTER (WHERE Owner IS NOT NULL) AS avglen_Owner, count(*) FILTER (WHERE Owner IS NOT NULL AND list_contains(tk_Owner, 'sundial')) AS n0, count(*) FILTER (WHERE Owner IS NOT NULL AND list_contains(tk_Owner, 'airlines')) AS n1, count(Manufacturer) AS docs_Manufacturer, avg(len(tk_Manufacturer)) FILTER (WHERE Manufacturer IS NOT NULL) AS avglen_Manufacturer, count(*) FILTER (WHERE Manufacturer IS NOT NULL AND list_contains(tk_Manufacturer, 'aviora')) AS n2 FROM d),
x AS (SELECT d.*, s.*, len(list_filter(tk_Owner, lambda t: t = 'sundial')) AS tf0, len(list_filter(tk_Owner, lambda t: t = 'airlines')) AS tf1, len(list_filter(tk_Manufacturer, lambda t: t = 'aviora')) AS tf2 FROM d, s WHERE coalesce(list_has_any(tk_Owner, ['sundial', 'airlines']), false) AND coalesce(list_has_any(tk_Manufacturer, ['aviora']), false)),
sc AS (SELECT *, (CASE WHEN tf0 > 0 THEN ln(1 + (docs_Owner - n0 + 0.5)::DOUBLE / (n0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * len(tk_Owner) / avglen_Owner)) ELSE 0 END + CASE WHEN tf1 > 0 THEN ln(1 + (docs_Owner - n1 + 0.5)::DOUBLE / (n1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * len(tk_Owner) / avglen_Owner)) ELSE 0 END + CASE WHEN tf2 > 0 THEN ln(1 + (docs_Manufacturer - n2 + 0.5)::DOUBLE / (n2 + 0.5)) * tf2 * 2.2 / (tf2 + 1.2 * (0.25 + 0.75 * len(tk_Manufacturer) / avglen_Manufacturer)) ELSE 0 END)::DOUBLE AS score FROM x),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, TailNum, Owner, SerialNumber)::INTEGER AS position, (count(*) OVER ())::BIGINT AS total FROM sc)
SELECT position, total, score, TailNum, Owner, OwnerState, Manufacturer, Model, ManufacturerYear, SerialNumber, EngineManufacturer, EngineModel FROM r WHERE position >= 1 AND position <= 5
