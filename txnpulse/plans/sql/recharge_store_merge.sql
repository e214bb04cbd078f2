-- with: recharge_common
WITH stored AS (
  SELECT store_key, field, TRY_CAST(value AS DECIMAL(38,2)) AS value FROM store_hashes
), daily AS (
  SELECT day, count(*) AS orders, count(*) FILTER (WHERE success) AS successes, sum(fee) AS money
  FROM recharge_facts GROUP BY day
), minutes AS (
  SELECT minute, count(*) AS orders, count(*) FILTER (WHERE success) AS successes, sum(fee) AS money
  FROM recharge_facts GROUP BY minute
), run AS (
  SELECT 'order:dayall:' || day AS store_key, 'orders' AS field, CAST(orders AS DECIMAL(38,2)) AS value FROM daily
  UNION ALL SELECT 'order:dayall:' || day, 'success', CAST(successes AS DECIMAL(38,2)) FROM daily
  UNION ALL SELECT 'order:dayall:' || day, 'money', CAST(money AS DECIMAL(38,2)) FROM daily
  UNION ALL SELECT 'order:minall:' || minute, 'orders', CAST(orders AS DECIMAL(38,2)) FROM minutes
  UNION ALL SELECT 'order:minall:' || minute, 'success', CAST(successes AS DECIMAL(38,2)) FROM minutes
  UNION ALL SELECT 'order:minall:' || minute, 'money', CAST(money AS DECIMAL(38,2)) FROM minutes
)
SELECT store_key, field, CAST(sum(value) AS DECIMAL(38,2)) AS value
FROM (SELECT * FROM stored UNION ALL SELECT * FROM run)
WHERE starts_with(store_key, 'order:dayall:') OR starts_with(store_key, 'order:minall:')
GROUP BY store_key, field
