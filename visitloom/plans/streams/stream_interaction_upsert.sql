WITH bought AS (
    -- include: ../products/bought_products.sql
)
SELECT fullVisitorId, item_id, sum(quantity)::BIGINT AS interaction_count,
       sum(price * quantity) / 1e6 AS total_revenue
FROM bought
GROUP BY ALL
HAVING sum(quantity) > 0
