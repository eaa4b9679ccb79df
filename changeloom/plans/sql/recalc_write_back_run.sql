WITH payroll_lines AS (
    SELECT run_no, c.*, try_cast(j->>'NetPay' AS DECIMAL(18, 4)) AS given_net_pay
    FROM current_by_run JOIN valid_envelopes USING (source_table, seqno)
    JOIN payroll_line_changes c USING (seqno) WHERE source_table = 'ERP_PAYROLL_LINES'
), images (run_no, source_table, row_id, image) AS (
    SELECT run_no, 'ORDERS', order_id, (order_item_id, product_id, quantity, unit_price, line_total)::TEXT
    FROM lines_by_run JOIN runs USING (run_at)
    UNION ALL
    SELECT run_no, 'ERP_PAYROLL_RUNS', run_id, (line_id, employee_id, gross_pay, given_net_pay)::TEXT
    FROM payroll_lines
), touches AS (
    SELECT DISTINCT run_no, source_table, row_id
    FROM (FROM images UNION ALL SELECT run_no + 1, source_table, row_id, image FROM images)
    WHERE run_no > 1 GROUP BY run_no, source_table, row_id, image HAVING count(*) = 1
), parents AS (
    -- A write-back lasts while the same change stays current, and equals the lines all that time.
    SELECT c.*, count(t.row_id) OVER (PARTITION BY c.source_table, c.seqno) > 0 AS is_written_back
    FROM current_by_run c LEFT JOIN touches t USING (run_no, source_table, row_id)
    QUALIFY c.run_no = max(c.run_no) OVER (PARTITION BY c.source_table, c.row_id)
)
SELECT 'fct_orders' AS model, order_id AS row_id, status,
    if(is_written_back, coalesce(line_sum, 0), total_amount) AS amount
FROM parents JOIN orders_by_run USING (run_at, seqno)
LEFT JOIN (SELECT run_at, order_id, sum(total) AS line_sum FROM lines_by_run GROUP BY ALL)
    USING (run_at, order_id)
WHERE source_table = 'ORDERS'
UNION ALL
SELECT 'stg_payroll_lines', line_id, if(is_written_back, 'Adjusted', status), gross_pay
FROM current_payroll_lines LEFT JOIN current_payroll_runs r USING (run_id)
LEFT JOIN parents p ON p.seqno = r.seqno AND source_table = 'ERP_PAYROLL_RUNS'
