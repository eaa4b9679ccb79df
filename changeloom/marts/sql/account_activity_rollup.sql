SELECT a.account_id, strftime(activity_ts, '%Y-%m') AS activity_month, region,
    count(*) AS activity_count, count(*) FILTER (activity_type = 'STAGE_CHANGE') AS stage_changes,
    count(DISTINCT performed_by) AS rep_count, sum(amount_changed) AS amount_changed,
    max(activity_ts) AS last_activity_ts
FROM (SELECT DISTINCT * FROM crm_activities)
LEFT JOIN current_contacts c ON contact_id = entity_id
LEFT JOIN current_opportunities o ON opp_id = entity_id
LEFT JOIN current_accounts a ON a.account_id = CASE entity_type
    WHEN 'ACCOUNT' THEN entity_id WHEN 'CONTACT' THEN c.account_id
    WHEN 'OPPORTUNITY' THEN o.account_id END
GROUP BY ALL
