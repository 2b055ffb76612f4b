WITH cells AS (
    -- include: ../cleaning/session_cells.sql
),
profiled AS (
    SELECT column_name, data_type, count(value) AS non_null,
           min(TRY_CAST(value AS BIGINT)) FILTER (data_type = 'bigint') AS min_value,
           max(TRY_CAST(value AS BIGINT)) FILTER (data_type = 'bigint') AS max_value
    FROM cells
    GROUP BY ALL
)
SELECT column_name,
       CASE WHEN data_type = 'array' THEN 'drop_list'
            WHEN non_null = 0 THEN 'drop_empty'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'narrow'
            ELSE 'keep' END AS action,
       CASE action WHEN 'narrow' THEN 'int' WHEN 'keep' THEN data_type END AS stored_type,
       min_value, max_value
FROM profiled
