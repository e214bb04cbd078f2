-- with: order_common, ip_common
SELECT 'daily_revenue' AS metric, day AS group_key, CAST(NULL AS BIGINT) AS orders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS money
FROM order_facts GROUP BY day
UNION ALL
SELECT 'category_count', category, count(*), NULL FROM order_facts GROUP BY category
UNION ALL
SELECT 'region_revenue', region, NULL, CAST(sum(amount) AS DECIMAL(28,2)) FROM located_orders GROUP BY region
