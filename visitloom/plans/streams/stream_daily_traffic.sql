SELECT strptime(date, '%Y%m%d')::DATE AS date, count(*) AS sessions,
       count(DISTINCT visitId) AS total_visits,
       avg(if(totals.pageviews = 1, 1, 0)) AS bounce_rate,
       avg(totals.pageviews) AS avg_pageviews, avg(totals.timeOnSite) AS avg_session_duration,
       coalesce(sum(totals.transactionRevenue), 0) / 1e6 AS total_revenue
FROM web_sessions
GROUP BY ALL
