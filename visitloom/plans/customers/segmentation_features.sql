WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
)
SELECT session_id AS customer_id, deviceCategory AS device_type, country,
       coalesce(sum(transactionRevenue), 0) / 1e6 AS total_revenue,
       count(transactionRevenue) AS transaction_count,
       total_revenue / count(*) AS avg_transaction_value,
       max(timeOnSite) AS max_session_duration, min(timeOnSite) AS min_session_duration,
       avg(timeOnSite) AS avg_session_duration
FROM flat
WHERE in_year
GROUP BY session_id, deviceCategory, country
