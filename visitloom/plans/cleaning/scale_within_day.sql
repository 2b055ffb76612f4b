WITH flat AS (
    -- include: flat_sessions.sql
),
filled AS (
    SELECT session_id, date,
           coalesce(hits, median(hits) OVER day) AS totals_hits,
           coalesce(pageviews, median(pageviews) OVER day) AS totals_pageviews,
           coalesce(timeOnSite, median(timeOnSite) OVER day) AS totals_timeOnSite
    FROM flat
    WHERE in_year
    WINDOW day AS (PARTITION BY date)
)
SELECT session_id, date,
       (COLUMNS('^totals_') - avg(COLUMNS('^totals_')) OVER (PARTITION BY date))
           / coalesce(nullif(stddev_pop(COLUMNS('^totals_')) OVER (PARTITION BY date), 0), 1)
FROM filled
