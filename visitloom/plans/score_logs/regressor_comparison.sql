WITH scores AS (
    -- include: revenue_scores.sql
)
SELECT model, count(*) AS examples, avg(abs(error)) AS mean_absolute_error,
       avg(error ^ 2) AS mean_squared_error, sqrt(avg(error ^ 2)) AS root_mean_squared_error,
       avg(ln((1 + greatest(actual, 0)) / (1 + greatest(estimate, 0))) ^ 2)
           AS mean_squared_log_error,
       median(abs(error)) AS median_absolute_error,
       1 - avg(error ^ 2) / nullif(var_pop(actual), 0) AS r2_score,
       1 - var_pop(error) / nullif(var_pop(actual), 0) AS explained_variance
FROM scores
GROUP BY model
