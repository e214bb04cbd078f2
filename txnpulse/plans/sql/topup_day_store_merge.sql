-- with: topup_common
WITH stored AS (
  SELECT store_key, field, TRY_CAST(value AS DECIMAL(38,2)) AS value FROM store_hashes
), run AS (
  SELECT 'phone:daymoney:' || strftime(event_time, '%Y-%m-%d') AS store_key, CAST(NULL AS VARCHAR) AS field,
         CAST(sum(amount) AS DECIMAL(38,2)) AS value
  FROM topup_facts GROUP BY 1
)
SELECT store_key, field, CAST(sum(value) AS DECIMAL(38,2)) AS value
FROM (SELECT * FROM stored UNION ALL SELECT * FROM run)
WHERE regexp_full_match(store_key, 'phone:daymoney:[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field IS NULL
GROUP BY store_key, field
