-- uses: billing_report
SELECT account_id, month, sum(included_revenue + overage_revenue)::DECIMAL(28, 4) AS earned
FROM billing_report
GROUP BY account_id, month
