WITH flat AS (
    -- include: flat_sessions.sql
)
SELECT session_id,
       coalesce(pageviews, median(pageviews) OVER ()) AS pageviews_median,
       coalesce(pageviews, avg(pageviews) OVER ()) AS pageviews_mean,
       coalesce(timeOnSite, median(timeOnSite) OVER ()) AS time_on_site_median,
       coalesce(timeOnSite, avg(timeOnSite) OVER ()) AS time_on_site_mean,
       coalesce(country, (
           SELECT country FROM flat GROUP BY 1 ORDER BY count(country) DESC, country LIMIT 1
       )) AS country_mode,
       coalesce(campaign, (
           SELECT campaign FROM flat GROUP BY 1 ORDER BY count(campaign) DESC, campaign LIMIT 1
       )) AS campaign_mode,
       coalesce(campaign, 'missing') AS campaign_constant
FROM flat
