SELECT topic_partition, record_offset, value FROM recharge_feed
WHERE coalesce(try(json_type(value)) = 'OBJECT', false)
  AND try(json_extract_string(value, '$.serviceName')) = 'reChargeNotifyReq'
