-- with: topup_common
SELECT * FROM topup_facts
