WITH visitors AS (
    SELECT list_unique(list(device.deviceCategory))::BIGINT AS devices
    FROM web_sessions
    WHERE date BETWEEN '20170101' AND '20170331'
    GROUP BY fullVisitorId
)
SELECT coalesce(['Single Device', 'Two Devices'][devices], 'Three or More Devices') AS device_usage,
       count(*) AS user_count, avg(devices) AS avg_devices_used
FROM visitors
GROUP BY ALL
