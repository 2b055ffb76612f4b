WITH labelled AS (
    SELECT fullVisitorId || visitId AS session_id,
           if(totals.transactions > 0, 1, 0) AS made_purchase
    FROM web_sessions
    WHERE date BETWEEN '20160801' AND '20170731'
)
SELECT *,
       count(*) OVER () / count(DISTINCT made_purchase) OVER ()
           / count(*) OVER (PARTITION BY made_purchase) AS weight
FROM labelled
