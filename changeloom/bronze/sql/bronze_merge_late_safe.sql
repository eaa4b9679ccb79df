SELECT customer_id, customer_code, full_name, email, country, created_at, seqno, commit_ts,
    (SELECT min(run_at) FROM runs WHERE loaded_at < sees_before) AS merged_at
FROM current_customers
