WITH cells AS (
    SELECT unnest(['fullVisitorId', 'source', 'medium', 'campaign', 'deviceCategory', 'country'])
               AS column_name,
           unnest([fullVisitorId, trafficSource.source, trafficSource.medium,
                   trafficSource.campaign, device.deviceCategory, geoNetwork.country]) AS value
    FROM web_sessions
)
SELECT column_name, value,
       count(value) OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) - 1 AS code,
       count(*) AS row_count
FROM cells
GROUP BY column_name, value
