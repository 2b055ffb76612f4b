WITH quarter_hits AS (
    -- include: quarter_hits.sql
)
SELECT hit.page.pagePath AS pagePath, count(*) AS pageviews, avg(hit.time) AS avg_time_on_page,
       sum(hit.isExit::INTEGER)::BIGINT AS exits,
       round(10000 * exits / pageviews) / 100 AS exit_rate
FROM quarter_hits
WHERE hit.type = 'PAGE'
GROUP BY 1
ORDER BY pageviews DESC, pagePath NULLS LAST
LIMIT 20
