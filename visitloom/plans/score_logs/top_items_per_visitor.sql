WITH candidates AS (
    -- include: ranked_candidates.sql
)
SELECT * FROM candidates WHERE position <= 5
