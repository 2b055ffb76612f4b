WITH flagged AS (
    -- include: session_flags.sql
),
features AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, visits AS totals_visits, hits AS totals_hits,
           pageviews AS totals_pageviews, timeOnSite AS totals_timeOnSite,
           coalesce(bounces, 0) AS totals_bounces,
           coalesce(transactions, 0) AS totals_transactions,
           coalesce(transactionRevenue, 0) AS totals_transactionRevenue,
           coalesce(totalTransactionRevenue, 0) AS totals_totalTransactionRevenue,
           day_of_week, month, quarter, COLUMNS('^is_')
    FROM flagged
),
cells AS (UNPIVOT features ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE value)
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation,
       count(*) AS row_count
FROM cells AS a
JOIN cells AS b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
HAVING isfinite(correlation) AND abs(correlation) > 0.8
