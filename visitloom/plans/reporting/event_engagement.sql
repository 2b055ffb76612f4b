WITH quarter_hits AS (
    -- include: quarter_hits.sql
)
SELECT hit.eventInfo.eventCategory AS eventCategory, hit.eventInfo.eventAction AS eventAction,
       count(*) AS event_count
FROM quarter_hits
WHERE hit.type = 'EVENT'
GROUP BY ALL
ORDER BY event_count DESC, eventCategory NULLS LAST, eventAction NULLS LAST
LIMIT 20
