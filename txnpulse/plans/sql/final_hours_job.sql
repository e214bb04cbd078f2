-- with: recharge_common, topup_common, order_common
WITH facts AS (
  SELECT 'recharge' AS source, r.record_ts, d.event_time, d.fee AS money FROM recharge_decoded d JOIN recharge_feed r USING (topic_partition, record_offset)
  UNION ALL
  SELECT 'topup', r.record_ts, d.event_time, d.amount FROM topup_facts d JOIN topup_feed r USING (topic_partition, record_offset)
  UNION ALL
  SELECT 'order', r.record_ts, d.event_time, d.amount FROM order_facts d JOIN order_feed r USING (topic_partition, record_offset)
), timed AS (
  SELECT source, date_trunc('hour', event_time) AS window_start, money,
         epoch_us(record_ts) < epoch_us(date_trunc('hour', event_time) + INTERVAL 25 HOUR) AS on_time
  FROM facts
), newest AS (
  SELECT 'recharge' AS source, epoch_us(max(record_ts)) AS read_to FROM recharge_feed
  UNION ALL
  SELECT 'topup', epoch_us(max(record_ts)) FROM topup_feed
  UNION ALL
  SELECT 'order', epoch_us(max(record_ts)) FROM order_feed
)
SELECT source, window_start,
       count(*) FILTER (WHERE on_time) AS orders,
       CAST(coalesce(sum(money) FILTER (WHERE on_time), 0) AS DECIMAL(28,2)) AS money,
       count(*) FILTER (WHERE NOT on_time) AS late_orders,
       CAST(coalesce(sum(money) FILTER (WHERE NOT on_time), 0) AS DECIMAL(28,2)) AS late_money
FROM timed JOIN newest USING (source)
WHERE epoch_us(window_start + INTERVAL 25 HOUR) <= read_to
GROUP BY source, window_start
