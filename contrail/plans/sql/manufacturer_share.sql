-- Top ten makers by row count; share of all rows rounded half up to 2 places in integers.
WITH n AS (SELECT count(*) AS n FROM aircraft),
c AS (SELECT Manufacturer, count(*)::BIGINT AS Total FROM aircraft GROUP BY Manufacturer),
r AS (SELECT Manufacturer, Total, ((Total * 20000 + n) // (2 * n))::DOUBLE / 100 AS PercentageTotal,
             row_number() OVER (ORDER BY Total DESC, Manufacturer)::INTEGER AS rank
      FROM c, n)
SELECT Manufacturer, Total, PercentageTotal, rank FROM r WHERE rank <= 10
