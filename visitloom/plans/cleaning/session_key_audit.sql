SELECT fullVisitorId || visitId AS session_id, count(*) AS row_count,
       count(DISTINCT fullVisitorId) AS visitors, count(DISTINCT date) AS dates,
       row_count * row_count * row_count AS joined_rows
FROM web_sessions
WHERE date BETWEEN '20160801' AND '20170731'
GROUP BY session_id
HAVING row_count > 1
