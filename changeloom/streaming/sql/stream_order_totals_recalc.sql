WITH touched_orders AS (
    SELECT DISTINCT order_id, true AS was_touched FROM cdc_order_items
    WHERE order_item_id IN (SELECT order_item_id FROM cdc_order_items WHERE op IS NOT NULL)
)
SELECT order_id, coalesce(was_touched, false) AS touched,
    if(was_touched, coalesce(line_sum, 0), total_amount) AS total_amount
FROM current_orders
LEFT JOIN touched_orders USING (order_id)
LEFT JOIN (SELECT order_id, sum(total) AS line_sum FROM current_lines GROUP BY ALL) USING (order_id)
