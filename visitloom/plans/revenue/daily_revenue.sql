WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS transaction_date
    FROM flat
    WHERE in_year
)
SELECT transaction_date, count(date) AS sessions,
       coalesce(sum(transactionRevenue), 0) / 1e6 AS total_revenue
FROM calendar
LEFT JOIN flat ON date = transaction_date
GROUP BY transaction_date
