-- with: recharge_common
SELECT province, hour, count(*) AS failures FROM recharge_facts WHERE NOT success GROUP BY province, hour
