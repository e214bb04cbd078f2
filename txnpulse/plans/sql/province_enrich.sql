-- with: recharge_common
SELECT topic_partition, record_offset, province_code, province, success, fee, day, hour, minute FROM recharge_facts
