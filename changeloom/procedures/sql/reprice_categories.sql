WITH bumps AS (
    SELECT category_id, arg_max(pct_bump, call_id) AS bump FROM proc_calls
    WHERE proc_name = 'reprice_category' AND pct_bump IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, category_id, list_price AS old_price,
    round(list_price::DECIMAL(28, 4) * (1 + if(is_active, coalesce(bump, 0), 0)), 4)::DECIMAL(38, 4)
        AS new_price,
    is_active AND bump IS NOT NULL AS repriced
FROM current_products LEFT JOIN bumps USING (category_id)
