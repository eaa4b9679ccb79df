SELECT mov_id, wh_code, sku_code, qty_change
FROM current_movements JOIN warehouses USING (wh_id) JOIN current_skus USING (sku_id)
WHERE wh_code = 'WH-004'
