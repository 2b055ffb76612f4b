WITH days AS (
    -- include: campaign_daily.sql
)
SELECT date, source, medium, campaign,
       (users - avg(users) OVER ()) / nullif(stddev_samp(users) OVER (), 0) AS normalized_users,
       (pageviews - avg(pageviews) OVER ()) / nullif(stddev_samp(pageviews) OVER (), 0)
           AS normalized_pageviews,
       (revenue - avg(revenue) OVER ()) / nullif(stddev_samp(revenue) OVER (), 0)
           AS normalized_revenue,
       made_purchase, (dayofweek(date) + 1)::INTEGER AS day_of_week, month(date)::INTEGER AS month
FROM days
QUALIFY campaign IS NOT NULL
