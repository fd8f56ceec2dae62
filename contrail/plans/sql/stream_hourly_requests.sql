-- Distinct request ids per hour of their Timestamp and carrier.
WITH m AS (
  SELECT message_id, received_at, value, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS v FROM request_messages
), o AS (SELECT * FROM m WHERE v IS NOT NULL),
r AS (
  SELECT json_extract_string(v, '$.Carrier') AS Carrier, json_extract_string(v, '$.UUID') AS UUID,
         CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.Timestamp'), '^\s+|\s+$', '', 'g'), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN timezone('UTC', TRY_CAST(regexp_replace(json_extract_string(v, '$.Timestamp'), '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)) ELSE TRY_CAST(regexp_replace(json_extract_string(v, '$.Timestamp'), '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS Timestamp
  FROM o
)
SELECT date_trunc('hour', Timestamp) AS hour, Carrier, count(DISTINCT UUID) AS requests
FROM r WHERE Timestamp IS NOT NULL AND UUID IS NOT NULL GROUP BY ALL
