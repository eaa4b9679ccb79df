SELECT DISTINCT product_id, sku, product_name, list_price, is_active, category_id, category_name,
    description AS category_description, valid_from
FROM snapshot_versions JOIN cdc_products USING (seqno) LEFT JOIN categories USING (category_id)
WHERE source_table = 'PRODUCTS' AND valid_to IS NULL
