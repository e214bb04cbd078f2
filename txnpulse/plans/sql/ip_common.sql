ip_lines AS (
  SELECT line, string_split(line, '|') AS parts
  FROM ip_range_lines
  WHERE line <> '' AND NOT starts_with(line, '#')
),
ip_fields AS (
  SELECT line, parts,
         TRY_CAST(parts[3] AS BIGINT) AS ip_start,
         TRY_CAST(parts[4] AS BIGINT) AS ip_end,
         parts[7] AS region
  FROM ip_lines
),
ip_checked AS (
  SELECT *,
         coalesce(len(parts) >= 7
                  AND regexp_full_match(parts[3], '[0-9]+') AND regexp_full_match(parts[4], '[0-9]+')
                  AND ip_start IS NOT NULL AND ip_end IS NOT NULL
                  AND ip_start <= ip_end AND ip_end <= 4294967295, false) AS well_formed
  FROM ip_fields
),
ip_well AS (
  SELECT row_number() OVER () AS rid, line, ip_start, ip_end, region FROM ip_checked WHERE well_formed
),
ip_overlapping AS (
  SELECT DISTINCT a.rid
  FROM ip_well a JOIN ip_well b ON a.rid <> b.rid AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
),
ip_ranges AS (
  SELECT ip_start, ip_end, region FROM ip_well WHERE rid NOT IN (SELECT rid FROM ip_overlapping)
),
order_ipnum AS (
  SELECT f.*,
         CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                   AND TRY_CAST(regexp_extract(string_split(ip, '.')[1], '^0*([0-9]{1,3})$', 1) AS BIGINT) <= 255
                   AND TRY_CAST(regexp_extract(string_split(ip, '.')[2], '^0*([0-9]{1,3})$', 1) AS BIGINT) <= 255
                   AND TRY_CAST(regexp_extract(string_split(ip, '.')[3], '^0*([0-9]{1,3})$', 1) AS BIGINT) <= 255
                   AND TRY_CAST(regexp_extract(string_split(ip, '.')[4], '^0*([0-9]{1,3})$', 1) AS BIGINT) <= 255
              THEN TRY_CAST(regexp_extract(string_split(ip, '.')[1], '^0*([0-9]{1,3})$', 1) AS BIGINT) * 16777216
                 + TRY_CAST(regexp_extract(string_split(ip, '.')[2], '^0*([0-9]{1,3})$', 1) AS BIGINT) * 65536
                 + TRY_CAST(regexp_extract(string_split(ip, '.')[3], '^0*([0-9]{1,3})$', 1) AS BIGINT) * 256
                 + TRY_CAST(regexp_extract(string_split(ip, '.')[4], '^0*([0-9]{1,3})$', 1) AS BIGINT) END AS ip_num
  FROM order_facts f
),
located_orders AS (
  SELECT o.*, r.region
  FROM order_ipnum o LEFT JOIN ip_ranges r ON o.ip_num BETWEEN r.ip_start AND r.ip_end
)
