SELECT fullVisitorId, count(hit.time) AS total_hits, avg(hit.time) AS avg_time_per_hit,
       max(hit.time) AS max_time_per_hit,
       count(*) FILTER (hit.isEntrance) AS num_entrance_pages,
       count(*) FILTER (hit.isExit) AS num_exit_pages,
       count(DISTINCT hit.eventInfo.eventCategory) AS num_unique_events,
       count(DISTINCT hit.transaction.transactionId) AS num_transactions,
       coalesce(sum(hit.transaction.transactionRevenue), 0)::BIGINT AS total_revenue,
       count(DISTINCT hit.item.productName) AS num_unique_products_viewed
FROM (SELECT fullVisitorId, unnest(hits) AS hit FROM web_sessions)
GROUP BY fullVisitorId
