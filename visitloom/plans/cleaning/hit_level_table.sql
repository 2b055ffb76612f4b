SELECT fullVisitorId || visitId AS session_id, fullVisitorId, visitId,
       strptime(date, '%Y%m%d')::DATE AS date, hit.hitNumber, hit.time, hit.hour, hit.minute,
       hit.isEntrance IS TRUE AS isEntrance, hit.isExit IS TRUE AS isExit,
       hit.page.pagePath AS page_pagePath,
       hit.page.pageTitle AS page_pageTitle,
       hit.eventInfo.eventCategory AS eventInfo_eventCategory,
       hit.eventInfo.eventAction AS eventInfo_eventAction,
       hit.eventInfo.eventLabel AS eventInfo_eventLabel,
       hit.transaction.transactionId AS transaction_transactionId,
       hit.transaction.transactionRevenue AS transaction_transactionRevenue,
       hit.item.productName AS item_productName,
       hit.item.productCategory AS item_productCategory,
       hit.item.productSKU AS item_productSKU,
       hit.item.itemRevenue AS item_itemRevenue
FROM (SELECT fullVisitorId, visitId, date, unnest(hits) AS hit FROM web_sessions)
