SELECT call_id,
    (SELECT coalesce(max(mov_id), 0) FROM cdc_stock_movements)
        + row_number() OVER (ORDER BY call_id) AS mov_id,
    wh_id, sku_id, qty_change, coalesce(notes, 'via view') AS reason, called_at AS mov_date
FROM proc_calls
WHERE proc_name = 'insert_movement' AND wh_id IS NOT NULL AND sku_id IS NOT NULL
    AND qty_change IS NOT NULL
