WITH images AS (
    SELECT run_at, product_id, category_id, sku, product_name, list_price, is_active
    FROM products_by_run
), before AS (
    SELECT * EXCLUDE (run_at) FROM images WHERE run_at = '2025-03-01'
), after AS (
    SELECT * EXCLUDE (run_at) FROM images WHERE run_at = '2025-07-01'
)
SELECT *, count(*) OVER (PARTITION BY product_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS change_action FROM (FROM before EXCEPT FROM after)
    UNION ALL SELECT *, 'INSERT' FROM (FROM after EXCEPT FROM before)
)
