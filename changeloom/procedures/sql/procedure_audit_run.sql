-- Replays each row's calls one at a time, and compares the state at the end of each round.
WITH RECURSIVE calls AS (
    SELECT *, if(called_at < '2025-07-01 12:00', 1, 2) AS round_no FROM proc_calls
), bumps AS (
    SELECT * FROM calls WHERE proc_name = 'reprice_category' AND pct_bump IS NOT NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY round_no, category_id)
), requests AS (
    SELECT 'ORDERS' AS source_table, order_id AS row_id, round_no, call_id, new_status, amount, notes
    FROM calls WHERE proc_name = 'update_order'
    UNION ALL BY NAME
    SELECT 'PRODUCTS' AS source_table, e.product_id AS row_id, round_no, call_id, element_no,
        new_price AS amount, is_active
    FROM call_elements e JOIN calls USING (call_id) WHERE e.proc_name = 'patch_products'
    UNION ALL BY NAME
    SELECT 'PRODUCTS' AS source_table, p.product_id AS row_id, round_no, call_id, pct_bump
    FROM bumps JOIN current_products p USING (category_id)
), turns AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY source_table, row_id ORDER BY round_no, call_id, element_no) AS turn
    FROM requests
), replayed (source_table, row_id, turn, round_no, status, amount, notes, is_active) AS (
    SELECT * FROM (
        SELECT 'ORDERS', order_id, 0::BIGINT, 0, status, total_amount::DECIMAL(38, 4), notes, NULL
        FROM current_orders
        UNION ALL
        SELECT 'PRODUCTS', product_id, 0, 0, NULL, list_price, NULL, is_active FROM current_products
    )
    UNION ALL
    SELECT t.source_table, t.row_id, t.turn, t.round_no, coalesce(new_status, status),
        if(r.is_active AND pct_bump IS NOT NULL,
            round(r.amount::DECIMAL(28, 4) * (1 + pct_bump), 4)::DECIMAL(38, 4),
            coalesce(t.amount, r.amount)),
        coalesce(t.notes, r.notes), coalesce(t.is_active, r.is_active)
    FROM replayed r
    JOIN turns t ON t.source_table = r.source_table AND t.row_id = r.row_id AND t.turn = r.turn + 1
), ends AS (
    SELECT * FROM replayed QUALIFY turn = max(turn) OVER (PARTITION BY source_table, row_id, round_no)
)
SELECT round_no, source_table, row_id, lag(status) OVER w AS old_status, status AS new_status,
    lag(amount) OVER w AS old_amount, amount AS new_amount, lag(notes) OVER w AS old_notes,
    notes AS new_notes
FROM ends WINDOW w AS (PARTITION BY source_table, row_id ORDER BY round_no)
QUALIFY round_no > 0 AND (old_status, old_amount, old_notes) IS DISTINCT FROM (status, amount, notes)
