-- A message's offset is its place in its partition.
SELECT topic_partition, row_number() OVER (PARTITION BY topic_partition ORDER BY message_id) - 1 AS log_offset, message_id, received_at, value
FROM request_messages
