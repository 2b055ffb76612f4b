SELECT centroid_id, list(numerical_value ORDER BY feature) AS position
FROM segment_centres
GROUP BY centroid_id
