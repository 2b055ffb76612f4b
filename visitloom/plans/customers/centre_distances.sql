WITH customers AS (
    -- include: segmentation_features.sql
),
centres AS (
    -- include: centre_positions.sql
),
points AS (
    SELECT customer_id, device_type, country, avg_session_duration IS NOT NULL AS has_duration,
           [coalesce(avg_session_duration, avg(avg_session_duration) OVER ()),
            avg_transaction_value, total_revenue, transaction_count] AS point
    FROM customers
)
SELECT customer_id, device_type, country, has_duration,
       list_sort([
           {'distance': list_distance(point, centre.position), 'cluster_id': centre.centroid_id}
           FOR centre IN all_centres
       ]) AS nearest
FROM points, (SELECT list(centres) AS all_centres FROM centres)
