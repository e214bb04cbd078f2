-- with: order_common, ip_common
SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS by_day,
       CAST((SELECT sum(amount) FROM located_orders) AS DECIMAL(38,2)) AS by_region,
       CAST(sum(amount) AS DECIMAL(38,2)) IS NOT DISTINCT FROM CAST((SELECT sum(amount) FROM located_orders) AS DECIMAL(38,2)) AS matched
FROM order_facts
