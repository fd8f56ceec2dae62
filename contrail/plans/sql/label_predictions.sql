-- Delay class text of each stored prediction.
SELECT UUID, prediction, CASE prediction WHEN 0 THEN 'Early (15+ Minutes Early)' WHEN 1 THEN 'Slightly Early (0-15 Minute Early)' WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)' WHEN 3 THEN 'Very Late (30+ Minutes Late)' END AS label FROM prediction_results
