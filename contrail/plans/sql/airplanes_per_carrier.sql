-- Sorted known tails per carrier; FleetCount also counts null and blank once each.
SELECT Carrier,
       coalesce(list_sort(list(DISTINCT TailNum) FILTER (WHERE TailNum <> '')), []::VARCHAR[]) AS TailNumbers,
       (count(DISTINCT TailNum) + max(CASE WHEN TailNum IS NULL THEN 1 ELSE 0 END))::BIGINT AS FleetCount
FROM on_time GROUP BY Carrier
