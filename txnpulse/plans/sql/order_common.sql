order_split AS (
  SELECT topic_partition, record_offset, value, record_ts,
         string_split(value, ' ') AS parts
  FROM order_feed
),
order_typed AS (
  SELECT *,
         parts[1] AS order_time,
         CASE WHEN regexp_full_match(parts[1], '[0-9]{12}') THEN try_strptime(parts[1], '%Y%m%d%H%M') END AS event_time,
         CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(round(CAST(parts[5] AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount
  FROM order_split
),
order_parsed AS (
  SELECT topic_partition, record_offset, value, event_time,
         substr(order_time, 1, 8) AS day, parts[2] AS ip, parts[3] AS category, parts[4] AS item, amount,
         CASE WHEN value IS NULL OR len(parts) < 5 THEN 'short_line'
              WHEN event_time IS NULL THEN 'bad_time'
              WHEN amount IS NULL THEN 'bad_amount' END AS reject_reason
  FROM order_typed
),
order_facts AS (
  SELECT topic_partition, record_offset, event_time, day, ip, category, item, amount
  FROM order_parsed WHERE reject_reason IS NULL
)
