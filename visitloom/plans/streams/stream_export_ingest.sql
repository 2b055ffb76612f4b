WITH decoded AS (
    -- include: ../cleaning/decoded_exports.sql
)
SELECT date, count(*) AS sessions, count(*) FILTER (unreadable) AS unreadable,
       count(DISTINCT geoNetwork_country) AS countries,
       coalesce(sum(totals_pageviews), 0)::BIGINT AS pageviews,
       coalesce(sum(totals_transactionRevenue), 0)::BIGINT AS revenue_micros
FROM decoded
GROUP BY date
