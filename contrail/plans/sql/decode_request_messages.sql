-- Typed twelve-field requests of messages that are JSON objects.
WITH m AS (
  SELECT message_id, received_at, value, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS v FROM request_messages
), o AS (SELECT * FROM m WHERE v IS NOT NULL)
SELECT message_id, received_at, json_extract_string(v, '$.Carrier') AS Carrier, CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.DayOfMonth'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.DayOfMonth'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS DayOfMonth,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.DayOfWeek'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.DayOfWeek'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS DayOfWeek, CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.DayOfYear'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.DayOfYear'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS DayOfYear,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.DepDelay'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.DepDelay'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS DepDelay, json_extract_string(v, '$.Dest') AS Dest, CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.Distance'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.Distance'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Distance,
       CAST(CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.FlightDate'), '^\s+|\s+$', '', 'g'), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN timezone('UTC', TRY_CAST(regexp_replace(json_extract_string(v, '$.FlightDate'), '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)) ELSE TRY_CAST(regexp_replace(json_extract_string(v, '$.FlightDate'), '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS DATE) AS FlightDate, json_extract_string(v, '$.FlightNum') AS FlightNum, json_extract_string(v, '$.Origin') AS Origin,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.Timestamp'), '^\s+|\s+$', '', 'g'), '[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN timezone('UTC', TRY_CAST(regexp_replace(json_extract_string(v, '$.Timestamp'), '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)) ELSE TRY_CAST(regexp_replace(json_extract_string(v, '$.Timestamp'), '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS Timestamp, json_extract_string(v, '$.UUID') AS UUID
FROM o
