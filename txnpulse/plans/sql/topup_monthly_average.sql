-- with: topup_common
SELECT phone, strftime(event_time, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS money,
       count(*) AS topups, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_money
FROM topup_facts GROUP BY 1, 2
