-- The top-ten shares folded into one ordered array.
WITH n AS (SELECT count(*) AS n FROM aircraft),
c AS (SELECT Manufacturer, count(*)::BIGINT AS Total FROM aircraft GROUP BY Manufacturer),
r AS (SELECT Manufacturer, Total, ((Total * 20000 + n) // (2 * n))::DOUBLE / 100 AS PercentageTotal,
             row_number() OVER (ORDER BY Total DESC, Manufacturer) AS rank
      FROM c, n)
SELECT list({'Manufacturer': Manufacturer, 'Total': Total, 'PercentageTotal': PercentageTotal} ORDER BY rank) AS data
FROM r WHERE rank <= 10
