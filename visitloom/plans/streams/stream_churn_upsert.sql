WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
)
SELECT fullVisitorId, min(date) AS first_visit, max(date) AS last_visit,
       count(DISTINCT date) AS num_visits, sum(pageviews)::BIGINT AS total_pageviews,
       sum(timeOnSite)::BIGINT AS total_time_on_site,
       sum(transactions)::BIGINT AS total_transactions,
       avg(pageviews) AS avg_pageviews, avg(timeOnSite) AS avg_time_on_site,
       if(max(date) + 30 < max(max(date)) OVER (), 1, 0) AS churned
FROM flat
GROUP BY fullVisitorId
