SELECT fullVisitorId || visitId AS session_id, fullVisitorId,
       strptime(date, '%Y%m%d')::DATE AS date,
       web_sessions.date BETWEEN '20160801' AND '20170731' AS in_year,
       totals.*, trafficSource.*, device.*, geoNetwork.*
FROM web_sessions
