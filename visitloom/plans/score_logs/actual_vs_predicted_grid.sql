WITH scores AS (
    -- include: revenue_scores.sql
)
SELECT model, floor(actual / 25)::BIGINT AS actual_bin,
       floor(estimate / 25)::BIGINT AS predicted_bin, count(*) AS sessions
FROM scores
GROUP BY ALL
