SELECT 'CRM_ACCOUNTS' AS source_table, seqno, account_code AS row_pk,
    if(op = 'U', 'UPDATE', 'INSERT') AS dml_action, name AS account_name, region, NULL AS stage,
    NULL AS amount_usd,
    json_object('ACCOUNT_CODE', account_code, 'NAME', name, 'REGION', region)::TEXT AS new_payload
FROM account_changes
WHERE op IS DISTINCT FROM 'D'
UNION ALL
SELECT 'CRM_OPPORTUNITIES', seqno, opp_id::TEXT, if(op = 'U', 'UPDATE', 'INSERT'), NULL, NULL,
    stage, amount_usd,
    concat('{"OPP_ID":', opp_id, ',"STAGE":', to_json(stage), ',"AMOUNT_USD":', amount_usd, '}')
FROM opportunity_changes
WHERE op IS DISTINCT FROM 'D'
