WITH sku_versions AS (
    SELECT DISTINCT valid_from, valid_to, s.* FROM snapshot_versions JOIN cdc_skus s USING (seqno)
    WHERE source_table = 'INV_SKU'
), movements AS (
    SELECT DISTINCT run_no, run_at, m.* FROM current_by_run JOIN cdc_stock_movements m USING (seqno)
    WHERE source_table = 'INV_STOCK_MOVEMENTS'
), positions AS (
    SELECT run_no, run_at, wh_code, sku_code,
        {wh_location: max(wh_location), sku_description: max(descr), unit_cost: max(unit_cost),
            current_qty: sum(qty_change)::BIGINT} AS p
    FROM movements m
    LEFT JOIN warehouses USING (wh_id)
    LEFT JOIN sku_versions s
        ON s.sku_id = m.sku_id AND valid_from <= run_at AND run_at < coalesce(valid_to, 'infinity')
    GROUP BY run_no, run_at, wh_code, sku_code
), compared AS (
    SELECT *, (lag(run_no) OVER w = run_no - 1 AND lag(p) OVER w IS NOT DISTINCT FROM p) IS TRUE AS same
    FROM positions WINDOW w AS (PARTITION BY wh_code, sku_code ORDER BY run_no)
)
SELECT wh_code, sku_code, p.*, p.current_qty * p.unit_cost::DECIMAL(38, 4) AS stock_value_usd,
    max(if(same, NULL, run_at)) OVER (PARTITION BY wh_code, sku_code) AS updated_at
FROM compared QUALIFY run_no = 3
