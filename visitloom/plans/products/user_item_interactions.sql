WITH bought AS (
    -- include: bought_products.sql
)
SELECT fullVisitorId, item_id, sum(quantity)::BIGINT AS interaction_count,
       sum(price * quantity) / 1e6 AS total_revenue
FROM bought
WHERE date BETWEEN '20170701' AND '20170731'
GROUP BY ALL
HAVING sum(quantity) > 0
