SELECT topic_partition, record_offset, value FROM recharge_feed WHERE contains(value, 'reChargeNotifyReq')
