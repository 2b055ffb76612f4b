WITH flat AS (
    -- include: ../cleaning/flat_sessions.sql
),
calendars AS (
    SELECT country, DATE '2016-08-01' + unnest(range(365))::INTEGER AS day
    FROM (SELECT DISTINCT country FROM flat WHERE in_year)
),
series AS (
    SELECT calendars.country, day, coalesce(sum(transactionRevenue), 0) / 1e6 AS revenue
    FROM calendars
    LEFT JOIN flat ON date = day AND flat.country IS NOT DISTINCT FROM calendars.country
    GROUP BY ALL
),
changes AS (
    SELECT country, revenue, revenue - lag(revenue) OVER days AS change,
           lag(revenue) OVER days - lag(revenue, 2) OVER days AS previous
    FROM series
    WINDOW days AS (PARTITION BY country ORDER BY day)
),
sloped AS (
    SELECT *,
           coalesce(sum(change * previous) OVER whole / nullif(sum(previous ^ 2) OVER whole, 0), 0)
               AS phi
    FROM changes
    WINDOW whole AS (PARTITION BY country)
)
SELECT country, sum(revenue) AS total_revenue, max(phi) AS phi,
       avg((change - phi * previous) ^ 2) AS variance,
       -363 / 2 * (ln(2 * pi() * nullif(variance, 0)) + 1) AS log_likelihood,
       4 - 2 * log_likelihood AS aic
FROM sloped
GROUP BY country
