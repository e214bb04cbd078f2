-- with: recharge_common, topup_common, order_common
WITH facts AS (
  SELECT 'recharge' AS source, r.record_ts, d.event_time FROM recharge_decoded d JOIN recharge_feed r USING (topic_partition, record_offset)
  UNION ALL
  SELECT 'topup', r.record_ts, d.event_time FROM topup_facts d JOIN topup_feed r USING (topic_partition, record_offset)
  UNION ALL
  SELECT 'order', r.record_ts, d.event_time FROM order_facts d JOIN order_feed r USING (topic_partition, record_offset)
), delays AS (
  SELECT source, CAST(floor((epoch_us(record_ts) - epoch_us(event_time)) / 3600000000.0) AS BIGINT) AS delay_hours, count(*) AS facts
  FROM facts GROUP BY ALL
)
SELECT source, delay_hours, facts,
       sum(facts) OVER (PARTITION BY source ORDER BY delay_hours) / sum(facts) OVER (PARTITION BY source) AS share_within
FROM delays
