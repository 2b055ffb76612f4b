WITH parsed AS (
    SELECT fullVisitorId, visitId, strptime(date, '%Y%m%d')::DATE AS date,
           list_bool_or([
               text IS NOT NULL AND json_type(TRY_CAST(text AS JSON)) IS DISTINCT FROM 'OBJECT'
               FOR text IN [totals, trafficSource, device, geoNetwork]
           ]) AS unreadable,
           TRY_CAST(COLUMNS(['totals', 'trafficSource', 'device', 'geoNetwork']) AS JSON)
    FROM session_exports
),
texts AS (
    SELECT fullVisitorId, visitId, date, unreadable,
           totals ->> 'visits' AS totals_visits,
           totals ->> 'hits' AS totals_hits,
           totals ->> 'pageviews' AS totals_pageviews,
           totals ->> 'timeOnSite' AS totals_timeOnSite,
           totals ->> 'bounces' AS totals_bounces,
           totals ->> 'transactions' AS totals_transactions,
           totals ->> 'transactionRevenue' AS totals_transactionRevenue,
           totals ->> 'totalTransactionRevenue' AS totals_totalTransactionRevenue,
           totals ->> 'newVisits' AS totals_newVisits,
           trafficSource ->> 'source' AS trafficSource_source,
           trafficSource ->> 'medium' AS trafficSource_medium,
           trafficSource ->> 'campaign' AS trafficSource_campaign,
           device ->> 'deviceCategory' AS device_deviceCategory,
           device ->> 'browser' AS device_browser,
           geoNetwork ->> 'country' AS geoNetwork_country
    FROM parsed
)
SELECT fullVisitorId, visitId, date,
       TRY_CAST(regexp_extract(COLUMNS('^totals_'), '^-?[0-9]+$') AS BIGINT),
       COLUMNS('^(?:trafficSource|device|geoNetwork)_'), unreadable
FROM texts
