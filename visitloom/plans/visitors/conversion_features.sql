WITH visitors AS (
    -- include: visitor_engagement.sql
)
SELECT * EXCLUDE (churned, total_transactions) RENAME (span AS days_since_first_visit)
FROM visitors
