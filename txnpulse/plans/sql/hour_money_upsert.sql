-- with: recharge_common
WITH run AS (
  SELECT hour AS ch_time, CAST(sum(fee) AS DECIMAL(38,18)) AS chargefee, count(*) AS charge_count
  FROM recharge_facts WHERE success GROUP BY hour
), all_rows AS (
  SELECT ch_time, CAST(chargefee AS DECIMAL(38,18)) AS chargefee, charge_count FROM hour_money
  UNION ALL SELECT * FROM run
)
SELECT ch_time, CAST(sum(chargefee) AS DOUBLE) AS chargefee, CAST(sum(charge_count) AS BIGINT) AS charge_count
FROM all_rows GROUP BY ch_time
