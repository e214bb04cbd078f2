WITH started AS (
  SELECT topic, topic_partition, max(record_offset) FILTER (record_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00') AS last_offset
  FROM text_feed GROUP BY ALL
), heard AS (
  SELECT value FROM text_feed JOIN started USING (topic, topic_partition)
  WHERE value IS NOT NULL AND (last_offset IS NULL OR record_offset > last_offset)
)
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS token FROM heard WHERE value = '' OR rtrim(value, ' ') <> '')
GROUP BY token
