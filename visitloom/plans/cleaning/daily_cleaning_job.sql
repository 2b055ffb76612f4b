WITH cleaned AS (
    -- include: cleaned_by_year.sql
)
SELECT session_id, date, (date - DATE '2016-08-01' + 1)::INTEGER AS chunk,
       coalesce(transactions, 0) AS totals_transactions,
       coalesce(transactionRevenue, 0) AS totals_transactionRevenue,
       COLUMNS('^(?:totals|trafficSource|device|geoNetwork)_')
FROM cleaned
WHERE in_year
