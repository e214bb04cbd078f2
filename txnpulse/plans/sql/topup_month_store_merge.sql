-- with: topup_common
WITH stored AS (
  SELECT store_key, field, TRY_CAST(value AS DECIMAL(38,18)) AS value FROM store_hashes
  WHERE starts_with(store_key, 'phone:monthmoney:')
), monthly AS (
  SELECT phone, strftime(event_time, '%Y-%m') AS month, sum(amount) AS money, count(*) AS topups
  FROM topup_facts GROUP BY 1, 2
), run AS (
  SELECT 'phone:monthmoney:' || phone || ':' || month AS store_key, 'money' AS field,
         CAST(money AS DECIMAL(38,18)) AS value FROM monthly
  UNION ALL
  SELECT 'phone:monthmoney:' || phone || ':' || month, 'count', CAST(topups AS DECIMAL(38,18)) FROM monthly
), touched AS (
  SELECT DISTINCT store_key FROM run
), merged AS (
  SELECT store_key, field, sum(value) AS value
  FROM (SELECT * FROM stored WHERE field <> 'avg' UNION ALL SELECT * FROM run)
  GROUP BY store_key, field
)
SELECT store_key, field, CAST(value AS DOUBLE) AS value FROM merged
UNION ALL
SELECT store_key, 'avg',
       CAST(max(CASE WHEN field = 'money' THEN value END) AS DOUBLE)
       / CAST(max(CASE WHEN field = 'count' THEN value END) AS DOUBLE)
FROM merged WHERE store_key IN (SELECT store_key FROM touched) GROUP BY store_key
UNION ALL
SELECT store_key, field, CAST(value AS DOUBLE) FROM stored
WHERE field = 'avg' AND store_key NOT IN (SELECT store_key FROM touched)
