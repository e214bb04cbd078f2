-- with: order_common
SELECT * FROM order_facts
