recharge_kept AS (
  SELECT topic_partition, record_offset, value
  FROM recharge_feed
  WHERE contains(value, 'reChargeNotifyReq')
),
recharge_fields AS (
  SELECT topic_partition, record_offset, value,
         coalesce(try(json_type(value)) = 'OBJECT', false) AS is_object,
         try(json_extract_string(value, '$.bussinessRst')) AS rst,
         try(json_extract_string(value, '$.chargefee')) AS fee_text,
         try(json_extract_string(value, '$.requestId')) AS request_id,
         try(json_extract_string(value, '$.provinceCode')) AS province_code
  FROM recharge_kept
),
recharge_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(request_id, 1, 12), '[0-9]{12}')
              THEN try_strptime(substr(request_id, 1, 12), '%Y%m%d%H%M') END AS event_time,
         coalesce(rst = '0000', false) AS success,
         CASE WHEN regexp_full_match(trim(fee_text), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(round(CAST(trim(fee_text) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS fee_value
  FROM recharge_fields
),
recharge_parsed AS (
  SELECT topic_partition, record_offset, value, request_id, province_code, success,
         CASE WHEN success THEN fee_value ELSE CAST(0 AS DECIMAL(18,2)) END AS fee,
         substr(request_id, 1, 8) AS day,
         substr(request_id, 1, 10) AS hour,
         substr(request_id, 1, 12) AS minute,
         event_time,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN rst IS NULL THEN 'no_result'
              WHEN event_time IS NULL THEN 'bad_request_id'
              WHEN success AND fee_value IS NULL THEN 'bad_fee' END AS reject_reason
  FROM recharge_typed
),
recharge_decoded AS (
  SELECT topic_partition, record_offset, request_id, province_code, success, fee, day, hour, minute, event_time
  FROM recharge_parsed WHERE reject_reason IS NULL
),
province_distinct AS (
  SELECT DISTINCT line FROM province_lines WHERE line <> ''
),
province_parsed AS (
  SELECT line, string_split(line, ' ')[1] AS province_code, string_split(line, ' ')[2] AS province
  FROM province_distinct
),
province_well AS (
  SELECT * FROM province_parsed
  WHERE province_code <> '' AND province IS NOT NULL AND province <> ''
),
province_single AS (
  SELECT province_code FROM province_well GROUP BY province_code HAVING count(DISTINCT province) = 1
),
provinces AS (
  SELECT DISTINCT w.province_code, w.province
  FROM province_well w JOIN province_single s ON w.province_code = s.province_code
),
recharge_facts AS (
  SELECT d.*, coalesce(p.province, '') AS province
  FROM recharge_decoded d LEFT JOIN provinces p ON d.province_code = p.province_code
)
