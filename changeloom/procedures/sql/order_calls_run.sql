-- Replays each order's calls one at a time.
WITH RECURSIVE turns AS (
    SELECT c.*, coalesce(n, 0) AS n, coalesce(added, 0) AS added,
        proc_name = 'append_lines' AND if(json_valid(json_arg), json_type(json_arg), '') = 'ARRAY'
            AS recounts,
        row_number() OVER (PARTITION BY order_id ORDER BY called_at >= '2025-07-01 12:00', call_id)
            AS turn
    FROM proc_calls c LEFT JOIN (
        SELECT call_id, count(*) AS n, sum(quantity * unit_price::DECIMAL(38, 4)) AS added
        FROM call_elements
        WHERE proc_name = 'append_lines' AND product_id IS NOT NULL AND unit_price IS NOT NULL
            AND quantity > 0
        GROUP BY ALL
    ) USING (call_id)
    WHERE proc_name IN ('update_order', 'stamp_notes', 'append_lines', 'delete_order')
), replayed (order_id, turn, status, total_amount, notes, line_count, line_sum, archived_by) AS (
    SELECT order_id, 0::BIGINT, status, total_amount::DECIMAL(38, 4), notes, count(order_item_id),
        coalesce(sum(total), 0), NULL::BIGINT
    FROM current_orders LEFT JOIN current_lines USING (order_id)
    GROUP BY order_id, status, total_amount, notes
    UNION ALL
    SELECT t.order_id, t.turn,
        if(proc_name = 'update_order', coalesce(new_status, status), status),
        CASE WHEN recounts THEN line_sum + added
            WHEN proc_name = 'update_order' THEN coalesce(amount, total_amount)
            ELSE total_amount END,
        CASE proc_name WHEN 'update_order' THEN coalesce(t.notes, r.notes)
            WHEN 'stamp_notes' THEN concat(r.notes, ' [C] [B] [A]')
            ELSE r.notes END,
        line_count + n, line_sum + added,
        if(proc_name = 'delete_order' AND status != 'Closed', call_id, NULL)
    FROM replayed r JOIN turns t ON t.order_id = r.order_id AND t.turn = r.turn + 1
    WHERE archived_by IS NULL
)
SELECT order_id, customer_id, order_date, r.status, r.total_amount, r.notes, line_count, archived_by
FROM replayed r JOIN current_orders USING (order_id)
QUALIFY turn = max(turn) OVER (PARTITION BY order_id)
