SELECT cell[1] AS column_name, cell[2] AS data_type, cell[3] AS value
FROM (
    SELECT unnest([
        ['fullVisitorId', 'string', fullVisitorId],
        ['visitId', 'bigint', visitId::VARCHAR],
        ['visitorId', 'bigint', visitorId::VARCHAR],
        ['date', 'string', date],
        ['totals_visits', 'bigint', totals.visits::VARCHAR],
        ['totals_hits', 'bigint', totals.hits::VARCHAR],
        ['totals_pageviews', 'bigint', totals.pageviews::VARCHAR],
        ['totals_timeOnSite', 'bigint', totals.timeOnSite::VARCHAR],
        ['totals_bounces', 'bigint', totals.bounces::VARCHAR],
        ['totals_transactions', 'bigint', totals.transactions::VARCHAR],
        ['totals_transactionRevenue', 'bigint', totals.transactionRevenue::VARCHAR],
        ['totals_totalTransactionRevenue', 'bigint', totals.totalTransactionRevenue::VARCHAR],
        ['trafficSource_source', 'string', trafficSource.source],
        ['trafficSource_medium', 'string', trafficSource.medium],
        ['trafficSource_campaign', 'string', trafficSource.campaign],
        ['device_deviceCategory', 'string', device.deviceCategory],
        ['geoNetwork_country', 'string', geoNetwork.country],
        ['hits', 'array', len(hits)::VARCHAR]
    ]) AS cell
    FROM web_sessions
)
