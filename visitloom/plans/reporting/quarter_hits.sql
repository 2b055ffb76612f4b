SELECT fullVisitorId, visitId, totals.transactions, unnest(hits) AS hit
FROM web_sessions
WHERE date BETWEEN '20170101' AND '20170331'
