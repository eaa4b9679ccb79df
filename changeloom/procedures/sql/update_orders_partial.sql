SELECT order_id, customer_id, order_date,
    coalesce(arg_max(new_status, call_id), status) AS status,
    coalesce(arg_max(amount, call_id), total_amount) AS total_amount,
    coalesce(arg_max(c.notes, call_id), o.notes) AS notes, count(call_id) AS call_count
FROM current_orders o
LEFT JOIN (FROM proc_calls WHERE proc_name = 'update_order') c USING (order_id)
GROUP BY order_id, customer_id, order_date, o.status, o.total_amount, o.notes
