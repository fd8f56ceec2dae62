-- Aircraft records with the most frequent spelling of each maker.
WITH a AS (
  SELECT *, lower(regexp_replace(regexp_replace(Manufacturer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS maker FROM aircraft
), s AS (SELECT maker, Manufacturer AS name, count(*) AS n FROM a GROUP BY ALL),
names AS (SELECT maker, name FROM s QUALIFY row_number() OVER (PARTITION BY maker ORDER BY n DESC, name) = 1)
SELECT TailNum, EngineManufacturer, EngineModel, name AS Manufacturer, ManufacturerYear, Model, Owner, OwnerState, SerialNumber
FROM a LEFT JOIN names USING (maker)
