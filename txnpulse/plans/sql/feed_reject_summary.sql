-- with: recharge_common, topup_common, order_common
WITH tagged AS (
  SELECT 'recharge_feed' AS feed, reject_reason FROM recharge_parsed
  UNION ALL SELECT 'topup_feed', reject_reason FROM topup_parsed
  UNION ALL SELECT 'order_feed', reject_reason FROM order_parsed
), totals AS (
  SELECT feed, count(*) AS messages FROM tagged GROUP BY feed
)
SELECT t.feed, t.reject_reason, count(*) AS rejects, any_value(m.messages) AS messages,
       CAST(count(*) AS DOUBLE) / any_value(m.messages) AS share
FROM tagged t JOIN totals m ON t.feed = m.feed
WHERE t.reject_reason IS NOT NULL
GROUP BY t.feed, t.reject_reason
