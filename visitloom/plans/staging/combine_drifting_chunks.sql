WITH decoded AS (
    -- include: ../cleaning/decoded_exports.sql
)
SELECT fullVisitorId || visitId AS session_id, date, totals_pageviews, totals_newVisits,
       device_browser, geoNetwork_country
FROM decoded
