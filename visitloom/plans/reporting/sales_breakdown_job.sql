WITH labelled AS (
    SELECT unnest(['source', 'device', 'country']) AS dimension,
           unnest([trafficSource.source, device.deviceCategory, geoNetwork.country]) AS label,
           totals.transactions, coalesce(totals.transactionRevenue, 0) AS micros
    FROM web_sessions
    WHERE date BETWEEN '20160801' AND '20170731'
)
SELECT dimension, label, count(*) AS total_visits,
       sum(transactions)::BIGINT AS total_transactions,
       total_transactions / total_visits AS conversion_rate,
       sum(micros) / 1e6 AS total_revenue
FROM labelled
GROUP BY dimension, label
QUALIFY dimension <> 'country'
    OR row_number() OVER (PARTITION BY dimension ORDER BY sum(micros) DESC, label NULLS LAST) <= 10
