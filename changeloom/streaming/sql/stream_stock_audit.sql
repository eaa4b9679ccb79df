SELECT DISTINCT seqno, mov_id, wh_id, sku_id, qty_change, 'INSERT' AS dml_action,
    json_object('MOV_ID', mov_id, 'WH_ID', wh_id, 'SKU_ID', sku_id, 'QTY_CHANGE', qty_change)::TEXT
        AS new_payload
FROM cdc_stock_movements
WHERE coalesce(op, 'I') = 'I'
