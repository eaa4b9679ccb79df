SELECT mov_id, m.sku_id, mov_date, qty_change,
    if(s.op = 'D', NULL, s.unit_cost) AS period_cost,
    qty_change * period_cost::DECIMAL(38, 4) AS period_value,
    today.unit_cost AS current_cost, qty_change * current_cost::DECIMAL(38, 4) AS current_value
FROM current_movements m
LEFT JOIN current_skus today ON today.sku_id = m.sku_id
LEFT JOIN cdc_skus s
    ON s.sku_id = m.sku_id AND (s.commit_ts <= mov_date OR s.commit_ts IS NULL OR s.op IS NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY mov_id ORDER BY s.commit_ts DESC NULLS LAST, s.seqno DESC)
