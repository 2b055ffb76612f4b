WITH numbered AS (
    SELECT *, ((strptime(date, '%Y%m%d')::DATE - DATE '2016-08-01') // 7 + 1)::INTEGER AS chunk
    FROM web_sessions
    WHERE date BETWEEN '20160801' AND '20170731'
)
SELECT chunk, DATE '2016-08-01' + 7 * (chunk - 1) AS start_date,
       least(DATE '2016-08-01' + 7 * chunk - 1, DATE '2017-07-31') AS end_date,
       count(*) AS sessions, count(DISTINCT fullVisitorId || visitId) AS session_ids,
       coalesce(sum(len(hits)), 0)::BIGINT AS hit_count,
       coalesce(sum(totals.transactionRevenue), 0)::BIGINT AS revenue_micros
FROM numbered
GROUP BY chunk
