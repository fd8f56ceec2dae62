-- Mean on-time distance of each request's exact directed route.
WITH r AS (SELECT DISTINCT request_id, Origin, Dest FROM delay_requests),
d AS (SELECT Origin, Dest, avg(Distance) AS Distance FROM on_time GROUP BY Origin, Dest)
SELECT r.request_id, r.Origin, r.Dest, d.Distance FROM r LEFT JOIN d ON r.Origin = d.Origin AND r.Dest = d.Dest
