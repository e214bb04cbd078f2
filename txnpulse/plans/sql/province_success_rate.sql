-- with: recharge_common
SELECT province, hour, count(*) AS orders, count(*) FILTER (WHERE success) AS successes,
       CAST((2000 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS success_rate
FROM recharge_facts GROUP BY province, hour
