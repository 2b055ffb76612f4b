WITH distances AS (
    -- include: centre_distances.sql
)
SELECT customer_id, device_type, country, nearest[1].cluster_id AS cluster_id,
       nearest[1].distance AS distance
FROM distances
