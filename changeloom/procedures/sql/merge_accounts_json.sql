WITH winners AS (
    SELECT call_id, element_no, text['account_code'] AS account_code, text FROM call_elements
    WHERE proc_name = 'merge_accounts' AND account_code IS NOT NULL AND text['name'] IS NOT NULL
        AND text['region'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY call_id DESC, element_no DESC) = 1
)
SELECT account_id, account_code, name AS account_name, region, 'KEEP' AS merge_action
FROM current_accounts ANTI JOIN winners USING (account_code)
UNION ALL
SELECT account_id, account_code, text['name'], text['region'], 'UPDATE'
FROM current_accounts JOIN winners USING (account_code)
UNION ALL
SELECT (SELECT coalesce(max(account_id), 0) FROM account_changes)
        + row_number() OVER (ORDER BY call_id, element_no),
    account_code, text['name'], text['region'], 'INSERT'
FROM winners ANTI JOIN current_accounts USING (account_code)
