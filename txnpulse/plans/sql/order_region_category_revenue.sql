-- with: order_common, ip_common
SELECT region, category, CAST(sum(amount) AS DECIMAL(28,2)) AS money FROM located_orders GROUP BY region, category
