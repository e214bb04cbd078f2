-- with: recharge_common
SELECT 'daily_overview' AS metric, CAST(NULL AS VARCHAR) AS province, day AS bucket, count(*) AS orders,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successes, CAST(sum(fee) AS DECIMAL(28,2)) AS money,
       CAST(NULL AS DOUBLE) AS success_rate
FROM recharge_facts GROUP BY day
UNION ALL
SELECT 'minute_trend', NULL, minute, count(*), count(*) FILTER (WHERE success), CAST(sum(fee) AS DECIMAL(28,2)), NULL
FROM recharge_facts GROUP BY minute
UNION ALL
SELECT 'hourly_failures', province, hour, count(*), NULL, NULL, NULL
FROM recharge_facts WHERE NOT success GROUP BY province, hour
UNION ALL
SELECT 'hourly_volume', NULL, hour, count(*), NULL, CAST(sum(fee) AS DECIMAL(28,2)), NULL
FROM recharge_facts WHERE success GROUP BY hour
UNION ALL
SELECT 'province_minute_volume', province, minute, count(*), NULL, CAST(sum(fee) AS DECIMAL(28,2)), NULL
FROM recharge_facts WHERE success GROUP BY province, minute
UNION ALL
SELECT 'province_hourly_volume', province, hour, count(*), NULL, CAST(sum(fee) AS DECIMAL(28,2)), NULL
FROM recharge_facts WHERE success GROUP BY province, hour
UNION ALL
SELECT 'success_rate', province, hour, count(*), count(*) FILTER (WHERE success), NULL,
       CAST((2000 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
FROM recharge_facts GROUP BY province, hour
