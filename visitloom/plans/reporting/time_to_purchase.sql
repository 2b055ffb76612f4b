WITH quarter_hits AS (
    -- include: quarter_hits.sql
),
buying_visits AS (
    SELECT max(hit.time) AS millis
    FROM quarter_hits
    WHERE transactions > 0
    GROUP BY fullVisitorId, visitId
)
SELECT CASE WHEN millis < 60000 THEN '< 1 min'
            WHEN millis < 300000 THEN '1-5 mins'
            WHEN millis < 900000 THEN '5-15 mins'
            ELSE '15+ mins' END AS time_bucket,
       count(*) AS purchase_count, avg(millis) / 1000 AS avg_time_to_purchase
FROM buying_visits
GROUP BY ALL
