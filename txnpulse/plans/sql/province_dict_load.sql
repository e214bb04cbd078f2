-- with: recharge_common
SELECT province_code, province FROM provinces
