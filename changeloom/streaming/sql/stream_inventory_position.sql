SELECT wh_id, sku_id, sum(qty_change)::BIGINT AS current_qty, count(*) AS movement_count
FROM current_movements
GROUP BY ALL
