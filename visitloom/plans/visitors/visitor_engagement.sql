WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
)
SELECT fullVisitorId,
       if(bool_or(transactions > 0), 1, 0) AS has_converted,
       if(max(date) + 30 < DATE '2017-08-01', 1, 0) AS churned,
       count(DISTINCT date) AS num_visits,
       avg(timeOnSite) AS avg_time_on_site, avg(pageviews) AS avg_pageviews,
       max(deviceCategory) AS device_category, max(country) AS country,
       max(medium) AS traffic_medium,
       sum(pageviews)::BIGINT AS total_pageviews, sum(timeOnSite)::BIGINT AS total_time_on_site,
       (max(date) - min(date))::INTEGER AS span,
       sum(transactions)::BIGINT AS total_transactions
FROM flat
WHERE date BETWEEN DATE '2017-07-01' AND DATE '2017-08-01'
GROUP BY fullVisitorId
