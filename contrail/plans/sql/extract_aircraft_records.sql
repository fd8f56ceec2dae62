-- Registry fields at fixed (table, cell) positions of each page; pages missing a cell give no row.
WITH t AS (
  SELECT TailNum, fetched_at,
         regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS tables
  FROM registry_pages
), c AS (
  SELECT TailNum, fetched_at,
         regexp_extract_all(tables[4], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS t3,
         regexp_extract_all(tables[5], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS t4,
         regexp_extract_all(tables[6], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS t5
  FROM t
), raw AS (
  SELECT TailNum, fetched_at, t3[2] AS SerialNumber, t3[6] AS Manufacturer, t3[10] AS Model,
         t3[26] AS ManufacturerYear, t4[2] AS Owner, t4[10] AS OwnerState, t5[2] AS EngineManufacturer,
         t5[6] AS EngineModel
  FROM c
)
SELECT TailNum, fetched_at,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(SerialNumber, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS SerialNumber,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(Manufacturer, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS Manufacturer,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(Model, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS Model,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(ManufacturerYear, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS ManufacturerYear,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(Owner, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS Owner,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(OwnerState, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS OwnerState,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(EngineManufacturer, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS EngineManufacturer,
  regexp_replace(replace(replace(replace(replace(replace(regexp_replace(EngineModel, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS EngineModel
FROM raw
WHERE SerialNumber IS NOT NULL AND Manufacturer IS NOT NULL AND Model IS NOT NULL AND ManufacturerYear IS NOT NULL
  AND Owner IS NOT NULL AND OwnerState IS NOT NULL AND EngineManufacturer IS NOT NULL AND EngineModel IS NOT NULL
