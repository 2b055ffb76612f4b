WITH candidates AS (
    -- include: ranked_candidates.sql
),
interactions AS (
    -- include: ../products/user_item_interactions.sql
),
buyers AS (
    SELECT fullVisitorId AS user_id, list(item_id) AS items
    FROM interactions
    WHERE item_id IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT user_id, position, confidence, len(items) AS wanted, item_id IN items AS relevant,
           avg((item_id IN items)::INTEGER) OVER (PARTITION BY user_id ORDER BY position)
               AS precision,
           percent_rank() OVER (PARTITION BY user_id ORDER BY position) AS depth
    FROM candidates
    JOIN buyers USING (user_id)
),
lists AS (
    SELECT sum(if(relevant, precision, 0)) / wanted AS average_precision,
           sum(if(relevant, 1 / log2(position + 1), 0))
               / list_sum([1 / log2(place + 2) FOR place IN range(wanted)]) AS gain
    FROM judged
    GROUP BY user_id, wanted
)
SELECT count(*) AS visitors, avg(average_precision) AS mean_average_precision, avg(gain) AS ndcg,
       (SELECT avg(depth) FROM judged WHERE relevant) AS average_rank,
       (SELECT avg((confidence - relevant::INTEGER) ^ 2) FROM judged) AS mean_squared_error
FROM lists
