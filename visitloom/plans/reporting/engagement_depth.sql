WITH buckets (label, low, high) AS (
    VALUES ('1 page', 1, 1), ('2-5 pages', 2, 5), ('6-10 pages', 6, 10)
)
SELECT coalesce(label, '10+ pages') AS pageview_bucket, count(*) AS sessions,
       avg(totals.timeOnSite) AS avg_session_duration,
       floor(10000 * count(*) FILTER (totals.transactions > 0) / sessions + 0.5) / 100
           AS conversion_rate
FROM web_sessions
LEFT JOIN buckets ON totals.pageviews BETWEEN low AND high
WHERE date BETWEEN '20170101' AND '20170331'
GROUP BY label
