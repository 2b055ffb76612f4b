WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
)
SELECT session_id, source AS traffic_source, medium AS traffic_medium,
       deviceCategory AS device_type, country, pageviews, timeOnSite AS time_on_site, transactions,
       coalesce(transactionRevenue, 0) / 1e6 AS revenue,
       source AS traffic_source_cat, deviceCategory AS device_type_cat, country AS country_cat,
       (pageviews - avg(pageviews) OVER ()) / nullif(stddev_samp(pageviews) OVER (), 0)
           AS normalized_pageviews,
       (timeOnSite - avg(timeOnSite) OVER ()) / nullif(stddev_samp(timeOnSite) OVER (), 0)
           AS normalized_time_on_site,
       if(transactions > 0, 1, 0) AS made_purchase
FROM flat
WHERE in_year
