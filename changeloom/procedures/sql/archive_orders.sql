WITH judged AS (
    SELECT call_id, CASE
        WHEN status IS NULL THEN 'not_found'
        WHEN status = 'Closed' THEN 'closed'
        WHEN row_number() OVER (PARTITION BY order_id ORDER BY call_id) > 1 THEN 'not_found'
        ELSE 'archived' END AS outcome, order_id
    FROM proc_calls LEFT JOIN current_orders USING (order_id)
    WHERE proc_name = 'delete_order'
)
SELECT judged.*, customer_id, order_date, status, total_amount, notes
FROM judged LEFT JOIN current_orders o ON o.order_id = judged.order_id AND outcome = 'archived'
