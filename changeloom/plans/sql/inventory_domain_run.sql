SELECT wh_code, sku_code, max(wh_location) AS wh_location, max(descr) AS sku_description,
    max(unit_cost) AS unit_cost, sum(qty_change)::BIGINT AS current_qty,
    sum(qty_change)::BIGINT * max(unit_cost)::DECIMAL(38, 4) AS stock_value_usd
FROM current_movements LEFT JOIN warehouses USING (wh_id) LEFT JOIN current_skus USING (sku_id)
GROUP BY ALL
