WITH scores AS (
    -- include: purchase_scores.sql
)
SELECT model, actual, predicted, count(*) AS count FROM scores GROUP BY ALL
