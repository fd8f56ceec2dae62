-- Per column, its values by frequency (ties by text), indexed from 0.
WITH s AS (
  SELECT 'Carrier' AS "column", Carrier AS value FROM delay_features
  UNION ALL SELECT 'DayOfMonth', CAST(DayOfMonth AS VARCHAR) FROM delay_features
  UNION ALL SELECT 'DayOfWeek', CAST(DayOfWeek AS VARCHAR) FROM delay_features
  UNION ALL SELECT 'DayOfYear', CAST(DayOfYear AS VARCHAR) FROM delay_features
  UNION ALL SELECT 'Origin', Origin FROM delay_features
  UNION ALL SELECT 'Dest', Dest FROM delay_features
  UNION ALL SELECT 'Route', Origin || '-' || Dest FROM delay_features
), c AS (SELECT "column", value, count(*)::BIGINT AS frequency FROM s WHERE value IS NOT NULL GROUP BY 1, 2),
v AS (SELECT "column", value, frequency,
             (row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value) - 1)::INTEGER AS index FROM c)
SELECT "column", value, frequency, index FROM v
