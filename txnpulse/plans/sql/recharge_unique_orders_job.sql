-- with: recharge_common
WITH known_orders AS (
  SELECT substr(request_id, 1, 8) AS day, request_id, count(*) AS messages, bool_or(success) AS succeeded,
         max(CASE WHEN success THEN fee END) AS fee
  FROM recharge_decoded GROUP BY request_id
)
SELECT day, count(*) AS orders, count(*) FILTER (succeeded) AS successes,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(28,2)) AS money, CAST(sum(messages) - count(*) AS BIGINT) AS repeats
FROM known_orders GROUP BY day
