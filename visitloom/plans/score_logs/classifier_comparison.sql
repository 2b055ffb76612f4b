WITH scores AS (
    -- include: purchase_scores.sql
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model ORDER BY probability)
               + (count(*) OVER (PARTITION BY model, probability) - 1) / 2 AS mid_rank
    FROM scores
),
metrics AS (
    SELECT model, count(*) AS examples, sum(actual)::BIGINT AS positives,
           coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision,
           coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
           avg((actual = predicted)::INTEGER) AS accuracy,
           coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0)
               AS f1_score,
           -avg(ln(greatest(if(actual = 1, probability, 1 - probability), 1e-15))) AS log_loss,
           (avg(mid_rank) FILTER (actual = 1) - (positives + 1) / 2)
               / nullif(examples - positives, 0) AS roc_auc
    FROM ranked
    GROUP BY model
)
SELECT model, (row_number() OVER (ORDER BY f1_score DESC, model))::INTEGER AS position,
       * EXCLUDE (model)
FROM metrics
