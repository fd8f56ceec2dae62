-- Each poll answered OK with the latest stored prediction of its UUID, else WAIT.
WITH mx AS (SELECT UUID, max(written_at) AS w FROM prediction_results GROUP BY UUID),
l AS (SELECT p.UUID, max(p.prediction) AS prediction FROM prediction_results p
      JOIN mx ON p.UUID = mx.UUID AND p.written_at = mx.w GROUP BY p.UUID)
SELECT s.poll_id, s.UUID, CASE WHEN l.UUID IS NULL THEN 'WAIT' ELSE 'OK' END AS status, l.prediction,
       CASE l.prediction WHEN 0 THEN 'Early (15+ Minutes Early)' WHEN 1 THEN 'Slightly Early (0-15 Minute Early)' WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)' WHEN 3 THEN 'Very Late (30+ Minutes Late)' END AS label
FROM status_polls s LEFT JOIN l ON s.UUID = l.UUID
