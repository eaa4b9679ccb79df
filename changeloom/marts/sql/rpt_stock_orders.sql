SELECT mov_id, wh_id, sku_id, qty_change, reason, mov_date, wh_code, wh_location, sku_code,
    descr AS sku_description, qty_change * unit_cost::DECIMAL(38, 4) AS movement_value_usd
FROM current_movements JOIN warehouses USING (wh_id) JOIN current_skus USING (sku_id)
