-- uses: billing_report
WITH lines AS (
    SELECT month, account_id, round(included_revenue + overage_revenue, 2) AS amount FROM billing_report
)
SELECT month, account_id, row_number() OVER (PARTITION BY month ORDER BY account_id) AS invoice_no,
       count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS total
FROM lines
WHERE account_id IS NOT NULL AND amount <> 0
GROUP BY month, account_id
