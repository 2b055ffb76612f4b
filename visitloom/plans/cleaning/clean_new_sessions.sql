WITH cleaned AS (
    -- include: cleaned_by_year.sql
)
SELECT session_id, totals_pageviews, totals_timeOnSite, trafficSource_source,
       device_deviceCategory, geoNetwork_country
FROM cleaned
WHERE date > DATE '2017-07-31'
