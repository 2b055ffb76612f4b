WITH buckets (label, low, high) AS (
    VALUES ('First Visit', 1, 1), ('2-5 Visits', 2, 5), ('6-10 Visits', 6, 10)
),
counters AS (SELECT totals.* FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331')
SELECT coalesce(label, '10+ Visits') AS visit_frequency, count(*) AS sessions,
       avg(timeOnSite) AS avg_session_duration, avg(pageviews) AS avg_pageviews,
       round(10000 * sum(transactions) / sessions) / 100 AS conversion_rate
FROM counters
LEFT JOIN buckets ON visits BETWEEN low AND high
GROUP BY label
