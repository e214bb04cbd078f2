-- with: topup_common
SELECT topic_partition, record_offset, value, reject_reason FROM topup_parsed WHERE reject_reason IS NOT NULL
