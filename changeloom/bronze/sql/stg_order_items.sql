SELECT order_item_id, order_id, product_id, quantity, unit_price, total AS line_total, commit_ts,
    loaded_at
FROM line_changes
WHERE op IS DISTINCT FROM 'D'
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC, seqno DESC) = 1
