-- with: topup_common
SELECT 'daily_total' AS metric, CAST(NULL AS VARCHAR) AS phone, strftime(event_time, '%Y-%m-%d') AS bucket,
       CAST(sum(amount) AS DECIMAL(28,2)) AS money, CAST(NULL AS BIGINT) AS topups, CAST(NULL AS DOUBLE) AS avg_money
FROM topup_facts GROUP BY 3
UNION ALL
SELECT 'monthly_average', phone, strftime(event_time, '%Y-%m'), CAST(sum(amount) AS DECIMAL(28,2)), count(*),
       CAST(sum(amount) AS DOUBLE) / count(*)
FROM topup_facts GROUP BY 2, 3
