WITH order_lists AS (
    SELECT customer_id, list(struct_pack(order_id, order_date, status, total_amount)
        ORDER BY order_date DESC, order_id) AS entries
    FROM current_orders GROUP BY ALL
), item_lists AS (
    SELECT customer_id, list(
        struct_pack(order_item_id, order_id := order_id, product_id, quantity, line_total := total)
        ORDER BY order_item_id) AS entries
    FROM current_lines JOIN current_orders USING (order_id) GROUP BY ALL
)
SELECT customer_id, customer_code, full_name, country,
    coalesce(order_lists.entries, []) AS order_list, coalesce(item_lists.entries, []) AS item_list
FROM current_customers
LEFT JOIN order_lists USING (customer_id)
LEFT JOIN item_lists USING (customer_id)
