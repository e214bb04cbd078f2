-- with: order_common
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS money, count(*) AS orders
FROM order_facts GROUP BY 1, 2
