SELECT contact_id, account_id, email, full_name, is_primary,
    coalesce(commit_ts, loaded_at) AS effective_ts
FROM contact_changes
WHERE op IS DISTINCT FROM 'D'
QUALIFY 1 = row_number() OVER (
    PARTITION BY contact_id ORDER BY effective_ts DESC, loaded_at DESC, seqno DESC)
