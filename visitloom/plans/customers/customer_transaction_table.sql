WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
)
SELECT session_id AS customer_id, coalesce(transactionRevenue, 0) / 1e6 AS revenue,
       date AS transaction_date, deviceCategory AS device_type, country
FROM flat
WHERE in_year
