SELECT region, stage, count(*) AS opp_count, sum(amount_usd) AS total_amount_usd,
    sum(amount_usd)::DOUBLE / count(*) AS avg_amount_usd
FROM current_opportunities LEFT JOIN current_accounts USING (account_id)
GROUP BY ALL
