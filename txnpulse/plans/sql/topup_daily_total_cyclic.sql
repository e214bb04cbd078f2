-- with: topup_common
SELECT strftime(event_time, '%d') AS day_of_month, CAST(sum(amount) AS DECIMAL(28,2)) AS money
FROM topup_facts GROUP BY 1
