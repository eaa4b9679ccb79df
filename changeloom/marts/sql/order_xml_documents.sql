WITH lines AS (
    SELECT order_id, count(*) AS n, string_agg(concat(
        '<Line><OrderItemId>', order_item_id, '</OrderItemId><Quantity>', quantity,
        '</Quantity><UnitPrice>', unit_price, '</UnitPrice><LineTotal>', total, '</LineTotal><SKU>',
        sku.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), '</SKU><ProductName>',
        product_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        '</ProductName></Line>'
    ), '' ORDER BY order_item_id) AS xml
    FROM current_lines JOIN current_products USING (product_id)
    GROUP BY ALL
)
SELECT order_id, if(customer_code IS NULL, 0, coalesce(n, 0)) AS line_count,
    if(customer_code IS NULL, '<OrderBundle/>', concat(
        '<OrderBundle><Order><OrderId>', order_id, '</OrderId><OrderDate>', order_date,
        '</OrderDate><Status>',
        status.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        '</Status><TotalAmount>', total_amount, '</TotalAmount><Customer><CustomerCode>',
        customer_code.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        '</CustomerCode><FullName>',
        full_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        '</FullName><Country>',
        country.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        '</Country></Customer>', xml, '</Order></OrderBundle>'
    )) AS order_xml
FROM current_orders LEFT JOIN current_customers USING (customer_id) LEFT JOIN lines USING (order_id)
