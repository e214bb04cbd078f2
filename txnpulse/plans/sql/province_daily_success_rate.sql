-- with: recharge_common
SELECT province, day, count(*) AS orders, count(*) FILTER (success) AS successes,
       CAST((2000 * count(*) FILTER (success) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS success_rate
FROM recharge_facts GROUP BY province, day
