-- with: recharge_common
SELECT province, hour, CAST(sum(fee) AS DECIMAL(28,2)) AS money, count(*) AS orders
FROM recharge_facts WHERE success GROUP BY province, hour
