WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
)
SELECT date, source, medium, campaign, count(DISTINCT fullVisitorId) AS users,
       sum(transactions)::BIGINT AS transactions, sum(transactionRevenue) / 1e6 AS revenue,
       sum(pageviews)::BIGINT AS pageviews, if(sum(transactions) > 0, 1, 0) AS made_purchase
FROM flat
WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
GROUP BY ALL
