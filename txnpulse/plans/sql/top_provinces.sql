-- with: recharge_common
WITH totals AS (
  SELECT province, count(*) AS orders, count(*) FILTER (WHERE success) AS successes,
         CAST((2000 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS success_rate
  FROM recharge_facts GROUP BY province
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank,
       province, orders, successes, success_rate
FROM totals ORDER BY orders DESC, province LIMIT 10
