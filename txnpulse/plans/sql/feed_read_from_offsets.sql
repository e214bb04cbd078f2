WITH starts AS (
  SELECT topic_partition, min(record_offset) + 100 AS start_offset
  FROM recharge_feed WHERE topic_partition % 2 = 0 GROUP BY topic_partition
)
SELECT f.topic_partition, f.record_offset, f.record_ts, f.value
FROM recharge_feed f JOIN starts s ON f.topic_partition = s.topic_partition AND f.record_offset >= s.start_offset
