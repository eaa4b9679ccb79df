SELECT order_id, if(n IS NULL, notes, concat(notes, repeat(' [C] [B] [A]', n))) AS notes,
    coalesce(n, 0) AS call_count
FROM current_orders
LEFT JOIN (
    SELECT order_id, count(*) AS n FROM proc_calls WHERE proc_name = 'stamp_notes' GROUP BY ALL
) USING (order_id)
