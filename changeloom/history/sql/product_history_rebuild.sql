WITH states AS (
    SELECT DISTINCT *, coalesce(commit_ts, TIMESTAMP '1970-01-01') AS valid_from,
        if(op = 'D', NULL, (product_name, list_price, is_active, category_id)) AS state
    FROM cdc_products
), turning_points AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY commit_ts NULLS FIRST, seqno)
)
SELECT product_id, (count(state) OVER own)::INT AS version_no, sku, product_name, list_price,
    is_active, category_id, valid_from, lead(valid_from) OVER own AS valid_to
FROM turning_points
WINDOW own AS (PARTITION BY product_id ORDER BY commit_ts NULLS FIRST, seqno)
QUALIFY op IS DISTINCT FROM 'D'
