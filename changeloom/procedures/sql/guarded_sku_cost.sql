SELECT call_id, sku_id,
    CASE WHEN amount IS NULL THEN 'invalid' WHEN amount < 0 THEN 'negative'
        WHEN unit_cost IS NULL THEN 'not_found' ELSE 'updated' END AS outcome,
    coalesce(last_value(if(outcome = 'updated', amount, NULL) IGNORE NULLS)
        OVER (PARTITION BY sku_id ORDER BY call_id), unit_cost) AS cost_after
FROM proc_calls LEFT JOIN current_skus USING (sku_id)
WHERE proc_name = 'update_cost'
