WITH quarter_hits AS (
    -- include: quarter_hits.sql
),
journeys AS (
    SELECT list(hit.page.pagePath ORDER BY hit.hitNumber NULLS FIRST, hit.page.pagePath NULLS FIRST)
               AS pages
    FROM quarter_hits
    WHERE hit.type = 'PAGE'
    GROUP BY fullVisitorId, visitId
),
moves AS (SELECT unnest(pages) AS current_page, unnest(pages[2:]) AS next_page FROM journeys)
SELECT *, count(*) AS frequency
FROM moves
WHERE next_page IS NOT NULL
GROUP BY ALL
ORDER BY frequency DESC, current_page NULLS LAST, next_page
LIMIT 20
