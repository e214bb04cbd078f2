-- with: order_common, ip_common
WITH stored AS (
  SELECT store_key, field, TRY_CAST(value AS DECIMAL(38,2)) AS value FROM store_hashes
), run AS (
  SELECT 'order:day:' || day AS store_key, 'money' AS field, CAST(sum(amount) AS DECIMAL(38,2)) AS value
  FROM order_facts GROUP BY day
  UNION ALL
  SELECT 'order:fac:' || category, 'count', CAST(count(*) AS DECIMAL(38,2)) FROM order_facts GROUP BY category
  UNION ALL
  SELECT 'order:local:' || region, 'money', CAST(sum(amount) AS DECIMAL(38,2))
  FROM located_orders WHERE region IS NOT NULL GROUP BY region
)
SELECT store_key, field, CAST(sum(value) AS DECIMAL(38,2)) AS value
FROM (SELECT * FROM stored UNION ALL SELECT * FROM run)
WHERE starts_with(store_key, 'order:day:') OR starts_with(store_key, 'order:fac:') OR starts_with(store_key, 'order:local:')
GROUP BY store_key, field
