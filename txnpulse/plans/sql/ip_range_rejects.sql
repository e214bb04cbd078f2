-- with: order_common, ip_common
SELECT line, 'malformed' AS reason FROM ip_checked WHERE NOT well_formed
UNION ALL
SELECT line, 'overlap' AS reason FROM ip_well WHERE rid IN (SELECT rid FROM ip_overlapping)
