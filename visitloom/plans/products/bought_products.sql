SELECT fullVisitorId, date, entry.productSKU || '_' || entry.v2ProductName AS item_id,
       entry.productQuantity AS quantity, entry.productPrice AS price
FROM (
    SELECT fullVisitorId, date,
           unnest(flatten([hit.product FOR hit IN hits IF hit.eCommerceAction.action_type = '6']))
               AS entry
    FROM web_sessions
)
