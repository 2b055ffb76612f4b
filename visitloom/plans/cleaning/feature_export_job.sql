WITH flagged AS (
    -- include: session_flags.sql
),
uncut AS (
    SELECT *, transactionRevenue AS revenue_to_cut, hits AS hits_to_cut,
           coalesce(nullif(visits, 0), 1) AS divisor
    FROM flagged
    WHERE in_year
),
segmented AS (
    -- include: segment_edges.sql
)
SELECT session_id, source, day_of_week, is_weekend, month, quarter, is_bounce, is_mobile, is_tablet,
       is_desktop, is_organic_search, is_paid_search, is_referral, is_us,
       pageviews / divisor AS avg_pageviews_per_session,
       coalesce(transactions, 0) / divisor AS conversion_rate,
       coalesce(transactionRevenue, 0) / divisor AS avg_revenue_per_session,
       user_value_segment, engagement_segment
FROM segmented
