SELECT model, estimate, coalesce(transactionRevenue, 0) / 1e6 AS actual, actual - estimate AS error
FROM revenue_score_log
WHERE isfinite(estimate)
