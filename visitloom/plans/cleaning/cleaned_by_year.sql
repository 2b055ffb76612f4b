WITH flat AS (
    -- include: flat_sessions.sql
),
year AS (SELECT * FROM flat WHERE in_year),
counts AS (
    SELECT field, value, count(*) AS rows
    FROM year UNPIVOT (value FOR field IN (source, medium, campaign, deviceCategory, country))
    GROUP BY ALL
),
books AS (
    SELECT map(list(field), list(sorted)) AS sorted, map(list(field), list(usual)) AS usual
    FROM (
        SELECT field, list(value ORDER BY value) AS sorted,
               first(value ORDER BY rows DESC, value) AS usual
        FROM counts
        GROUP BY field
    )
),
filled AS (
    SELECT *,
           coalesce(visits, (SELECT median(visits) FROM year)) AS totals_visits,
           coalesce(hits, (SELECT median(hits) FROM year)) AS totals_hits,
           coalesce(pageviews, (SELECT median(pageviews) FROM year)) AS totals_pageviews,
           coalesce(timeOnSite, (SELECT median(timeOnSite) FROM year)) AS totals_timeOnSite,
           coalesce(bounces, 0) AS totals_bounces
    FROM flat
)
SELECT session_id, date, in_year, timeOnSite, pageviews, transactions, transactionRevenue,
       coalesce(
           (COLUMNS('^totals_') - avg(COLUMNS('^totals_')) FILTER (in_year) OVER ())
               / nullif(stddev_pop(COLUMNS('^totals_')) FILTER (in_year) OVER (), 0),
           0
       ),
       coalesce(list_position(sorted['source'], coalesce(source, usual['source'])), 0) - 1
           AS trafficSource_source,
       coalesce(list_position(sorted['medium'], coalesce(medium, usual['medium'])), 0) - 1
           AS trafficSource_medium,
       coalesce(list_position(sorted['campaign'], coalesce(campaign, usual['campaign'])), 0) - 1
           AS trafficSource_campaign,
       coalesce(list_position(
           sorted['deviceCategory'], coalesce(deviceCategory, usual['deviceCategory'])
       ), 0) - 1 AS device_deviceCategory,
       coalesce(list_position(sorted['country'], coalesce(country, usual['country'])), 0) - 1
           AS geoNetwork_country
FROM filled, books
