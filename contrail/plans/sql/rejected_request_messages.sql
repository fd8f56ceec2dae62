-- Messages the scorer cannot use, with the first reason that applies.
WITH m AS (
  SELECT message_id, received_at, value, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END THEN value END AS v FROM request_messages
)
SELECT message_id, reason, value FROM (
  SELECT message_id, value,
         CASE WHEN v IS NULL THEN 'malformed'
              WHEN CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.DepDelay'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.DepDelay'), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN 'missing_dep_delay'
              WHEN CASE WHEN regexp_matches(regexp_replace(json_extract_string(v, '$.Distance'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.Distance'), '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN 'missing_distance' END AS reason
  FROM m
) WHERE reason IS NOT NULL
