-- with: recharge_common
SELECT topic_partition, record_offset, province, hour, minute, fee FROM recharge_facts WHERE success
