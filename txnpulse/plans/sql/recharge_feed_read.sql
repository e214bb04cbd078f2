SELECT topic, topic_partition, record_offset, record_ts, value FROM recharge_feed
