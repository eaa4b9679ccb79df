SELECT opp_id, account_id, title, stage, amount_usd, close_date, valid_from AS last_changed_at,
    account_name, region
FROM snapshot_versions
JOIN opportunity_changes USING (seqno)
LEFT JOIN (
    SELECT account_id, name AS account_name, region
    FROM snapshot_versions JOIN account_changes USING (seqno)
    WHERE source_table = 'CRM_ACCOUNTS' AND valid_to IS NULL
) USING (account_id)
WHERE source_table = 'CRM_OPPORTUNITIES' AND valid_to IS NULL
