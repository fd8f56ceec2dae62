-- The 20 busiest directed routes with their exact counts (an estimate with zero error).
WITH c AS (SELECT Origin, Dest, count(*)::BIGINT AS approx_count FROM on_time GROUP BY Origin, Dest)
SELECT Origin, Dest, approx_count FROM c ORDER BY approx_count DESC, Origin, Dest LIMIT 20
