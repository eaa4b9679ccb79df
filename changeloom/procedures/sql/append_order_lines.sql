SELECT call_id, element_no,
    (SELECT coalesce(max(order_item_id), 0) FROM cdc_order_items)
        + row_number() OVER (ORDER BY call_id, element_no) AS order_item_id,
    order_id, product_id, quantity, unit_price, quantity * unit_price::DECIMAL(38, 4) AS line_total,
    coalesce(held, 0) + sum(line_total) OVER (PARTITION BY order_id) AS order_total
FROM call_elements
SEMI JOIN current_orders USING (order_id)
LEFT JOIN (SELECT order_id, sum(total) AS held FROM current_lines GROUP BY ALL) USING (order_id)
WHERE proc_name = 'append_lines' AND product_id IS NOT NULL AND unit_price IS NOT NULL
    AND quantity > 0
