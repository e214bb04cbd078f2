-- with: recharge_common, topup_common, order_common, ip_common
SELECT 'recharge' AS source, topic_partition, record_offset, event_time, strftime(event_time, '%Y%m%d') AS day,
       fee AS amount, province AS place FROM recharge_facts
UNION ALL
SELECT 'topup', topic_partition, record_offset, event_time, strftime(event_time, '%Y%m%d'), amount, NULL FROM topup_facts
UNION ALL
SELECT 'order', topic_partition, record_offset, event_time, strftime(event_time, '%Y%m%d'), amount, region FROM located_orders
