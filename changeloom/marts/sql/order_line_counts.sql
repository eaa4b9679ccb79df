SELECT order_id, coalesce(n, 0) AS line_count,
    if(cents < 0, '$-', '$') || format('{:,}', trunc(abs(cents))::HUGEINT) || right(cents::TEXT, 3)
        AS total_amount_fmt
FROM (SELECT order_id, round(total_amount, 2) AS cents FROM current_orders)
LEFT JOIN (SELECT order_id, count(*) AS n FROM current_lines GROUP BY ALL) USING (order_id)
