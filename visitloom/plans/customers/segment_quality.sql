WITH assigned AS (
    -- include: assign_customer_segments.sql
),
positions AS (
    -- include: centre_positions.sql
),
clusters AS (
    SELECT cluster_id, position, avg(distance) AS spread
    FROM assigned
    JOIN positions ON cluster_id = centroid_id
    GROUP BY ALL
),
worst AS (
    SELECT max((a.spread + b.spread) / list_distance(a.position, b.position)) AS overlap
    FROM clusters AS a
    JOIN clusters AS b ON a.cluster_id <> b.cluster_id
    GROUP BY a.cluster_id
)
SELECT count(*) AS points, count(DISTINCT cluster_id)::INTEGER AS clusters,
       avg(distance ^ 2) AS mean_squared_distance,
       (SELECT avg(overlap) FROM worst) AS davies_bouldin_index
FROM assigned
