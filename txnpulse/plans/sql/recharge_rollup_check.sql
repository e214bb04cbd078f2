-- with: recharge_common
WITH daily AS (
  SELECT day, count(*) AS o, count(*) FILTER (WHERE success) AS s, sum(fee) AS m FROM recharge_facts GROUP BY day
), minutes AS (
  SELECT minute, count(*) AS o, count(*) FILTER (WHERE success) AS s, sum(fee) AS m FROM recharge_facts GROUP BY minute
), minutes_by_day AS (
  SELECT substr(minute, 1, 8) AS day, sum(o) AS o, sum(s) AS s, sum(m) AS m FROM minutes GROUP BY 1
), c1 AS (
  SELECT count(*) AS v FROM daily a FULL JOIN minutes_by_day b ON a.day = b.day
  WHERE a.day IS NULL OR b.day IS NULL OR a.o <> b.o OR a.s <> b.s OR a.m <> b.m
), pm AS (
  SELECT province, minute, sum(fee) AS m, count(*) AS o FROM recharge_facts WHERE success GROUP BY 1, 2
), ph AS (
  SELECT province, hour, sum(fee) AS m, count(*) AS o FROM recharge_facts WHERE success GROUP BY 1, 2
), pm_by_hour AS (
  SELECT province, substr(minute, 1, 10) AS hour, sum(m) AS m, sum(o) AS o FROM pm GROUP BY 1, 2
), c2 AS (
  SELECT count(*) AS v FROM ph a FULL JOIN pm_by_hour b ON a.province = b.province AND a.hour = b.hour
  WHERE a.hour IS NULL OR b.hour IS NULL OR a.m <> b.m OR a.o <> b.o
), hv AS (
  SELECT hour, sum(fee) AS m, count(*) AS o FROM recharge_facts WHERE success GROUP BY hour
), ph_by_hour AS (
  SELECT hour, sum(m) AS m, sum(o) AS o FROM ph GROUP BY hour
), c3 AS (
  SELECT count(*) AS v FROM hv a FULL JOIN ph_by_hour b ON a.hour = b.hour
  WHERE a.hour IS NULL OR b.hour IS NULL OR a.m <> b.m OR a.o <> b.o
), fails AS (
  SELECT province, hour, count(*) AS f FROM recharge_facts WHERE NOT success GROUP BY 1, 2
), rates AS (
  SELECT province, hour, count(*) AS o FROM recharge_facts GROUP BY 1, 2
), summed AS (
  SELECT coalesce(f.province, p.province) AS province, coalesce(f.hour, p.hour) AS hour,
         coalesce(f.f, 0) + coalesce(p.o, 0) AS o
  FROM fails f FULL JOIN ph p ON f.province = p.province AND f.hour = p.hour
), c4 AS (
  SELECT count(*) AS v FROM rates a FULL JOIN summed b ON a.province = b.province AND a.hour = b.hour
  WHERE a.hour IS NULL OR b.hour IS NULL OR a.o <> b.o
)
SELECT 'minute_to_day' AS check_name, CAST(v AS BIGINT) AS violations FROM c1
UNION ALL SELECT 'province_minute_to_hour', CAST(v AS BIGINT) FROM c2
UNION ALL SELECT 'province_hour_to_hour', CAST(v AS BIGINT) FROM c3
UNION ALL SELECT 'failures_plus_volume', CAST(v AS BIGINT) FROM c4
