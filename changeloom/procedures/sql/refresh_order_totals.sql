SELECT order_id, total_amount AS old_total, count(order_item_id) AS line_count,
    coalesce(sum(total), 0) AS new_total, old_total != new_total AS changed
FROM current_orders LEFT JOIN current_lines USING (order_id)
GROUP BY order_id, total_amount
