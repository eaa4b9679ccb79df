SELECT call_id, product_id,
    coalesce(lag(amount) OVER (PARTITION BY product_id ORDER BY call_id), list_price) AS old_price,
    amount AS new_price, called_at AS changed_at
FROM proc_calls JOIN current_products USING (product_id)
WHERE proc_name = 'update_price' AND amount IS NOT NULL
