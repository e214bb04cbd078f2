-- with: topup_common
SELECT strftime(event_time, '%Y-%m-%d') AS day, CAST(sum(amount) AS DECIMAL(28,2)) AS money
FROM topup_facts GROUP BY 1
