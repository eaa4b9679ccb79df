WITH earlier AS (
    SELECT order_id, customer_id, order_date, status, total_amount, notes
    FROM orders_by_run WHERE run_at = '2025-05-01'
), later AS (
    SELECT order_id, customer_id, order_date, status, total_amount, notes FROM current_orders
)
SELECT *, 'DELETE' AS change_action, order_id IN (SELECT order_id FROM later) AS is_update
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'INSERT', order_id IN (SELECT order_id FROM earlier) FROM (FROM later EXCEPT FROM earlier)
