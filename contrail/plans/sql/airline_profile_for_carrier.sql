-- The page of carrier ZX: profile and fleet.
WITH f AS (
  SELECT Carrier,
         coalesce(list_sort(list(DISTINCT TailNum) FILTER (WHERE TailNum <> '')), []::VARCHAR[]) AS TailNumbers,
         (count(DISTINCT TailNum) + max(CASE WHEN TailNum IS NULL THEN 1 ELSE 0 END))::BIGINT AS FleetCount
  FROM on_time WHERE Carrier = 'ZX' GROUP BY Carrier
)
SELECT coalesce(a.CarrierCode, f.Carrier) AS CarrierCode, a.Name, a.domain, a.logo_url, a.summary, a.url,
       f.TailNumbers, f.FleetCount
FROM (SELECT * FROM airlines WHERE CarrierCode = 'ZX') a FULL OUTER JOIN f ON a.CarrierCode = f.Carrier
