-- with: order_common
SELECT day, CAST(sum(amount) AS DECIMAL(28,2)) AS money FROM order_facts GROUP BY day
