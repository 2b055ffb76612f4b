WITH cells AS (
    -- include: session_cells.sql
)
SELECT column_name, data_type,
       CASE WHEN column_name = 'date' THEN 'date'
            WHEN data_type = 'array' THEN 'list'
            WHEN data_type = 'bigint' THEN 'numeric'
            ELSE 'categorical' END AS role,
       count(*) AS row_count, count(value) AS non_null
FROM cells
GROUP BY ALL
