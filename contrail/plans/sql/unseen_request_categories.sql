-- Requests whose Carrier, Origin, Dest or Route never occurs in the training export.
WITH r AS (SELECT DISTINCT request_id, Carrier, Origin, Dest FROM delay_requests),
vc AS (SELECT DISTINCT Carrier AS v FROM delay_features WHERE Carrier IS NOT NULL),
vo AS (SELECT DISTINCT Origin AS v FROM delay_features WHERE Origin IS NOT NULL),
vd AS (SELECT DISTINCT Dest AS v FROM delay_features WHERE Dest IS NOT NULL),
vr AS (SELECT DISTINCT Origin || '-' || Dest AS v FROM delay_features WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
u AS (
  SELECT r.request_id,
         list_filter([CASE WHEN vc.v IS NULL THEN 'Carrier' END, CASE WHEN vo.v IS NULL THEN 'Origin' END,
                      CASE WHEN vd.v IS NULL THEN 'Dest' END, CASE WHEN vr.v IS NULL THEN 'Route' END],
                     lambda x: x IS NOT NULL) AS unseen
  FROM r LEFT JOIN vc ON r.Carrier = vc.v LEFT JOIN vo ON r.Origin = vo.v LEFT JOIN vd ON r.Dest = vd.v
       LEFT JOIN vr ON r.Origin || '-' || r.Dest = vr.v
)
SELECT request_id, unseen FROM u WHERE len(unseen) > 0
