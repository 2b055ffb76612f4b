WITH examples AS (
    -- include: ../purchases/purchase_dataset.sql
)
SELECT * EXCLUDE (transactions, made_purchase) FROM examples
