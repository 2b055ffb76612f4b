WITH examples AS (
    -- include: ../purchases/purchase_dataset.sql
)
SELECT session_id, traffic_source, traffic_medium, device_type, country, pageviews, time_on_site,
       transactions, revenue
FROM examples
