-- with: recharge_common
SELECT line, 'malformed' AS reason FROM province_parsed
WHERE NOT (province_code <> '' AND province IS NOT NULL AND province <> '')
UNION ALL
SELECT w.line, 'conflict' AS reason FROM province_well w
WHERE w.province_code NOT IN (SELECT province_code FROM province_single)
