WITH cleaned AS (
    -- include: ../cleaning/cleaned_by_year.sql
)
SELECT session_id, coalesce(timeOnSite, avg(timeOnSite) OVER ()) AS timeOnSite,
       coalesce(pageviews, avg(pageviews) OVER ()) AS pageviews,
       coalesce(transactions, 0) AS transactions,
       trafficSource_source AS source, trafficSource_medium AS medium,
       device_deviceCategory AS deviceCategory, geoNetwork_country AS country,
       (isodow(date) - 1)::INTEGER AS day_of_week, (isodow(date) > 5)::INTEGER AS is_weekend,
       month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter,
       ln(1 + if(transactionRevenue > 0, transactionRevenue, 1e-6)) AS log_revenue
FROM cleaned
WHERE in_year
