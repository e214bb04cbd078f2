-- with: recharge_common
SELECT day, count(*) AS orders, count(*) FILTER (WHERE success) AS successes,
       CAST(sum(fee) AS DECIMAL(28,2)) AS money
FROM recharge_facts GROUP BY day
