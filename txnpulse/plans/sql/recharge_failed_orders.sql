-- with: recharge_common
SELECT topic_partition, record_offset, province, hour, fee FROM recharge_facts WHERE NOT success
