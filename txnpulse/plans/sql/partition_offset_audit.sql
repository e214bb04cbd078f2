WITH f AS (
  SELECT topic, topic_partition, record_offset FROM recharge_feed
  UNION ALL SELECT topic, topic_partition, record_offset FROM topup_feed
  UNION ALL SELECT topic, topic_partition, record_offset FROM order_feed
  UNION ALL SELECT topic, topic_partition, record_offset FROM text_feed
)
SELECT topic, topic_partition, min(record_offset) AS start_offset, max(record_offset) + 1 AS end_offset,
       count(*) AS records
FROM f GROUP BY topic, topic_partition
