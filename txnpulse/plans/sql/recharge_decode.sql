-- with: recharge_common
SELECT * FROM recharge_decoded
