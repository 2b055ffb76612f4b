SELECT fullVisitorId AS user_id,
       (row_number() OVER best_first)::INTEGER AS position,
       item_id, max(confidence) AS confidence
FROM item_score_log
WHERE item_id IS NOT NULL AND isfinite(confidence)
GROUP BY fullVisitorId, item_id
WINDOW best_first AS (PARTITION BY fullVisitorId ORDER BY max(confidence) DESC, item_id)
