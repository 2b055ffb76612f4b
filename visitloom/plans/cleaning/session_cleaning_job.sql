WITH flat AS (
    -- include: flat_sessions.sql
),
visitors AS (
    -- include: visitor_hit_features.sql
),
uncut AS (
    SELECT *, total_revenue AS revenue_to_cut, total_hits AS hits_to_cut,
           coalesce(nullif(visits, 0), 1) AS divisor
    FROM flat
    LEFT JOIN visitors USING (fullVisitorId)
),
segmented AS (
    -- include: segment_edges.sql
)
SELECT session_id, date, total_hits, num_transactions, total_revenue,
       num_transactions / divisor AS conversion_rate,
       total_revenue / divisor AS avg_revenue_per_session,
       user_value_segment, engagement_segment
FROM segmented
