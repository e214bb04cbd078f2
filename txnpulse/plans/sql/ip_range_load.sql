-- with: order_common, ip_common
SELECT ip_start, ip_end, region FROM ip_ranges
