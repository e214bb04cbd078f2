WITH t AS (
  SELECT topic_partition, record_offset, record_ts, split_part(value, ' ', 1) AS order_time
  FROM order_feed WHERE value IS NOT NULL
), p AS (
  SELECT *, CASE WHEN regexp_full_match(order_time, '[0-9]{12}') THEN try_strptime(order_time, '%Y%m%d%H%M') END AS ts
  FROM t
)
SELECT topic_partition, record_offset, order_time,
       epoch_ms(ts) AS event_ms,
       strftime(ts, '%Y%m%d%H%M') AS round_trip,
       epoch_us(record_ts) // 1000 AS record_ms,
       epoch_us(record_ts) // 1000 - epoch_ms(ts) AS gap_ms
FROM p
