-- with: recharge_common
SELECT 'proviAndFail' AS table_name, province, hour AS c_time, count(*) AS counts, CAST(NULL AS DECIMAL(28,2)) AS chargefee
FROM recharge_facts WHERE NOT success GROUP BY province, hour
UNION ALL
SELECT 'proAndMonAndCountMin', province, minute, count(*), CAST(sum(fee) AS DECIMAL(28,2))
FROM recharge_facts WHERE success GROUP BY province, minute
UNION ALL
SELECT 'proAndMonAndCountHour', province, hour, count(*), CAST(sum(fee) AS DECIMAL(28,2))
FROM recharge_facts WHERE success GROUP BY province, hour
