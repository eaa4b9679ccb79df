WITH lines AS (
    SELECT order_id, order_item_id, concat(
        '{"order_item_id":', order_item_id, ',"product_id":', product_id, ',"quantity":', quantity,
        ',"unit_price":', unit_price, ',"line_total":' || line_total, ',"sku":', to_json(sku), '}'
    ) AS line
    FROM current_lines JOIN current_products USING (product_id)
)
SELECT order_id, count(line) AS line_count,
    concat('[', string_agg(line, ',' ORDER BY order_item_id), ']') AS lines_json
FROM current_orders LEFT JOIN lines USING (order_id)
GROUP BY ALL
