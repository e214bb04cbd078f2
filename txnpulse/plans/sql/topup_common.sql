topup_fields AS (
  SELECT topic_partition, record_offset, value,
         coalesce(try(json_type(value)) = 'OBJECT', false) AS is_object,
         try(json_extract_string(value, '$.openid')) AS open_id,
         try(json_extract_string(value, '$.phoneNum')) AS phone,
         try(json_extract_string(value, '$.money')) AS money_text,
         try(json_extract_string(value, '$.date')) AS date_text,
         try(json_extract_string(value, '$.lat')) AS lat_text,
         try(json_extract_string(value, '$.log')) AS lon_text
  FROM topup_feed
),
topup_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(money_text), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(round(CAST(trim(money_text) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN CAST(TRY_CAST(date_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_time,
         CASE WHEN regexp_full_match(trim(lat_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(lat_text) AS DOUBLE))
              THEN TRY_CAST(trim(lat_text) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(lon_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(lon_text) AS DOUBLE))
              THEN TRY_CAST(trim(lon_text) AS DOUBLE) END AS lon
  FROM topup_fields
),
topup_parsed AS (
  SELECT *,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN phone IS NULL OR phone = '' THEN 'no_phone'
              WHEN amount IS NULL THEN 'bad_money'
              WHEN event_time IS NULL THEN 'bad_date' END AS reject_reason
  FROM topup_typed
),
topup_facts AS (
  SELECT topic_partition, record_offset, open_id, phone, amount, event_time, lat, lon
  FROM topup_parsed WHERE reject_reason IS NULL
)
