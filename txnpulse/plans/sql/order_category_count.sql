-- with: order_common
SELECT category, count(*) AS orders FROM order_facts GROUP BY category
