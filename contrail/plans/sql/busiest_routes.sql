-- The 20 busiest directed routes by row count, ties by Origin then Dest.
WITH c AS (SELECT Origin, Dest, count(*)::BIGINT AS count FROM on_time GROUP BY Origin, Dest),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, Origin, Dest)::INTEGER AS rank FROM c)
SELECT Origin, Dest, count, rank FROM r WHERE rank <= 20
