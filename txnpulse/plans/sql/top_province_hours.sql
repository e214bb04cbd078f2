-- with: recharge_common
WITH rates AS (
  SELECT province, hour, count(*) AS orders,
         CAST((2000 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS success_rate
  FROM recharge_facts GROUP BY province, hour
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province, hour) AS INTEGER) AS rank,
       province, hour, orders, success_rate
FROM rates ORDER BY orders DESC, province, hour LIMIT 10
