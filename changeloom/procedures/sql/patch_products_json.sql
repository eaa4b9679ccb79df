WITH patches AS (
    SELECT *, row_number() OVER (ORDER BY call_id, element_no) AS place
    FROM call_elements WHERE proc_name = 'patch_products'
)
SELECT product_id, coalesce(arg_max(new_price, place), p.list_price) AS list_price,
    coalesce(arg_max(patches.is_active, place), p.is_active) AS is_active,
    count(place) AS patch_count
FROM current_products p LEFT JOIN patches USING (product_id)
GROUP BY product_id, p.list_price, p.is_active
