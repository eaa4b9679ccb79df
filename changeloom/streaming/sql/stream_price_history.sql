SELECT seqno, product_id,
    lag(price) OVER (PARTITION BY product_id ORDER BY commit_ts NULLS FIRST, seqno) AS old_price,
    price AS new_price, commit_ts AS changed_at
FROM (SELECT DISTINCT *, if(op = 'D', NULL, list_price) AS price FROM cdc_products)
QUALIFY old_price != new_price
