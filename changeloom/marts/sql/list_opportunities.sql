SELECT list_no, row_number() OVER (PARTITION BY list_no ORDER BY amount_usd DESC, opp_id) AS row_no,
    opp_id, account_code, title, stage, amount_usd
FROM current_opportunities
JOIN current_accounts USING (account_id)
JOIN (VALUES (1), (2)) AS lists (list_no) ON list_no = 1 OR region = 'North'
