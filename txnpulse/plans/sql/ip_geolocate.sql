-- with: order_common, ip_common
SELECT topic_partition, record_offset, ip, ip_num, region, day, category, amount FROM located_orders
