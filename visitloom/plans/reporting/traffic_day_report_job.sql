WITH day AS (
    SELECT visitId, totals.pageviews, totals.timeOnSite,
           trafficSource.source, device.deviceCategory, geoNetwork.country
    FROM web_sessions
    WHERE date = '20170801'
),
labelled AS (
    SELECT 'source' AS section, source AS label, * FROM day
    UNION ALL SELECT 'device', deviceCategory, * FROM day
    UNION ALL SELECT 'country', country, * FROM day
)
SELECT 'overall' AS section, NULL::VARCHAR AS label, count(DISTINCT visitId) AS visits,
       avg(pageviews) AS avg_pageviews, avg(timeOnSite) AS avg_time_on_site,
       count(*) FILTER (pageviews = 1) / nullif(count(*), 0) AS bounce_rate
FROM day
UNION ALL
SELECT section, label, count(*), avg(pageviews), avg(timeOnSite),
       count(*) FILTER (pageviews = 1) / count(*)
FROM labelled
GROUP BY section, label
QUALIFY section <> 'country' OR row_number() OVER (
    PARTITION BY section ORDER BY avg(pageviews) DESC NULLS LAST, label NULLS LAST
) <= 10
