WITH distances AS (
    -- include: centre_distances.sql
)
SELECT count(*) AS points, avg(1 - nearest[1].distance / nearest[2].distance) AS silhouette_score
FROM distances
WHERE has_duration AND nearest[2].distance > 0
