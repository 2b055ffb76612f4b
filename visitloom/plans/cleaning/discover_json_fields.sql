WITH RECURSIVE records AS (
    SELECT row_number() OVER () AS row_id, strptime(date, '%Y%m%d')::DATE AS day,
           unnest(['totals', 'trafficSource', 'device', 'geoNetwork']) AS name,
           unnest([totals, trafficSource, device, geoNetwork]) AS text
    FROM session_exports
),
nodes AS (
    SELECT row_id, day, name, '_' AS separator, TRY_CAST(text AS JSON) AS content
    FROM records
    WHERE json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT row_id, day, name || separator || field.key, '.', field.value
    FROM nodes, json_each(content) AS field
    WHERE json_type(content) = 'OBJECT'
)
SELECT name AS column_name, count(DISTINCT row_id) AS present,
       count(DISTINCT row_id) FILTER (json_type(content) <> 'NULL') AS non_null,
       min(day) AS first_date, max(day) AS last_date
FROM nodes
WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
GROUP BY name
