WITH lists AS (
    SELECT fullVisitorId, visitId, date, TRY_CAST(hits AS JSON) -> '$[*]' AS elements
    FROM session_exports
    WHERE json_type(TRY_CAST(hits AS JSON)) = 'ARRAY'
),
elements AS (
    SELECT fullVisitorId, visitId, date, unnest(elements) AS hit
    FROM lists
    WHERE list_bool_and([coalesce(json_type(element), '') = 'OBJECT' FOR element IN elements])
),
numbered AS (
    SELECT *, [
        TRY_CAST(regexp_extract(text, '^-?[0-9]+$') AS BIGINT)
        FOR text IN json_extract_string(hit, [
            '$.hitNumber', '$.time', '$.hour', '$.minute',
            '$.transaction.transactionRevenue', '$.item.itemRevenue'
        ])
    ] AS numbers
    FROM elements
)
SELECT fullVisitorId || visitId AS session_id, fullVisitorId, visitId,
       strptime(date, '%Y%m%d')::DATE AS date,
       numbers[1] AS hitNumber, numbers[2] AS time, numbers[3] AS hour, numbers[4] AS minute,
       ((hit -> 'isEntrance')::VARCHAR = 'true') IS TRUE AS isEntrance,
       ((hit -> 'isExit')::VARCHAR = 'true') IS TRUE AS isExit,
       hit ->> '$.page.pagePath' AS page_pagePath,
       hit ->> '$.page.pageTitle' AS page_pageTitle,
       hit ->> '$.eventInfo.eventCategory' AS eventInfo_eventCategory,
       hit ->> '$.eventInfo.eventAction' AS eventInfo_eventAction,
       hit ->> '$.eventInfo.eventLabel' AS eventInfo_eventLabel,
       hit ->> '$.transaction.transactionId' AS transaction_transactionId,
       numbers[5] AS transaction_transactionRevenue,
       hit ->> '$.item.productName' AS item_productName,
       hit ->> '$.item.productCategory' AS item_productCategory,
       hit ->> '$.item.productSKU' AS item_productSKU,
       numbers[6] AS item_itemRevenue
FROM numbered
