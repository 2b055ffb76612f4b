WITH scores AS (
    -- include: purchase_scores.sql
),
counted AS (
    SELECT DISTINCT model, probability AS threshold,
           (sum(actual) OVER at_or_above)::BIGINT AS true_positives,
           (sum(1 - actual) OVER at_or_above)::BIGINT AS false_positives,
           (sum(actual) OVER whole)::BIGINT AS positives,
           (sum(1 - actual) OVER whole)::BIGINT AS negatives
    FROM scores
    WINDOW whole AS (PARTITION BY model),
           at_or_above AS (PARTITION BY model ORDER BY probability DESC)
)
SELECT model, threshold, true_positives / nullif(positives, 0) AS recall,
       false_positives / nullif(negatives, 0) AS false_positive_rate,
       true_positives, false_positives, negatives - false_positives AS true_negatives,
       positives - true_positives AS false_negatives
FROM counted
