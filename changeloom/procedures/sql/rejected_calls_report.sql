-- Replays the calls of each order and opportunity one at a time. A removed order has no state.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT call_id, proc_name, new_status, proc_name = 'update_stage' AS is_stage,
        if(is_stage, opp_id, order_id) AS row_id,
        row_number() OVER (PARTITION BY is_stage, row_id ORDER BY call_id) AS turn
    FROM proc_calls
    WHERE proc_name IN ('update_order', 'delete_order', 'append_lines', 'update_stage')
), found (is_stage, row_id, turn, state) AS (
    SELECT * FROM (
        SELECT false, order_id, 1::BIGINT, status FROM current_orders
        UNION ALL SELECT true, opp_id, 1, stage FROM current_opportunities
    )
    UNION ALL
    SELECT is_stage, row_id, turn + 1,
        if(proc_name = 'update_order' OR is_stage AND state != 'Won', coalesce(new_status, state), state)
    FROM found JOIN turns USING (is_stage, row_id, turn)
    WHERE proc_name != 'delete_order' OR state = 'Closed'
), calls AS (
    SELECT * FROM proc_calls
    LEFT JOIN (SELECT call_id, state FROM turns JOIN found USING (is_stage, row_id, turn))
        USING (call_id)
), judged AS (
    SELECT call_id, NULL::INT AS element_no, proc_name, CASE
        WHEN proc_name IN ('upsert_customers', 'merge_accounts', 'patch_products', 'append_lines')
            THEN if(if(json_valid(json_arg), json_type(json_arg), '') = 'ARRAY', NULL, 'malformed')
        WHEN proc_name IN ('update_order', 'delete_order', 'update_stage') AND state IS NULL
            THEN 'not_found'
        WHEN proc_name = 'delete_order' AND state = 'Closed' THEN 'closed'
        WHEN proc_name = 'update_stage' AND new_status IS NULL THEN 'invalid'
        WHEN proc_name = 'update_stage' AND state = 'Won' AND new_status != 'Won' THEN 'won_is_final'
        WHEN proc_name IN ('update_price', 'update_cost') AND amount IS NULL THEN 'invalid'
        WHEN proc_name = 'update_cost' AND amount < 0 THEN 'negative'
        WHEN proc_name = 'update_cost' AND (sku_id IN (SELECT sku_id FROM current_skus)) IS NOT TRUE
            OR proc_name = 'update_price'
                AND (product_id IN (SELECT product_id FROM current_products)) IS NOT TRUE
            OR proc_name = 'close_run'
                AND (run_id IN (SELECT run_id FROM current_payroll_runs)) IS NOT TRUE
            THEN 'not_found'
        WHEN proc_name = 'insert_movement' AND (wh_id IS NULL OR sku_id IS NULL OR qty_change IS NULL)
            THEN 'invalid'
        END AS reason
    FROM calls
    UNION ALL
    SELECT call_id, element_no, e.proc_name, CASE e.proc_name
        WHEN 'upsert_customers' THEN if((text['code'] || text['full_name']) IS NULL, 'invalid', NULL)
        WHEN 'merge_accounts'
            THEN if((text['account_code'] || text['name'] || text['region']) IS NULL, 'invalid', NULL)
        WHEN 'append_lines' THEN CASE
            WHEN state IS NULL THEN 'not_found'
            WHEN e.product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'invalid'
            WHEN quantity <= 0 THEN 'bad_quantity' END
        END
    FROM call_elements e JOIN calls USING (call_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
