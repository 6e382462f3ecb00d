-- uses: billing_report orders_monthly
WITH idle AS (
    SELECT *, least(hours_included_monthly, 0) AS covered
    FROM orders_monthly
    WHERE account_id IS DISTINCT FROM 1078
)
SELECT * FROM billing_report WHERE account_id = 1078
UNION ALL
SELECT account_id, order_month, order_type, ifnull(hours_included_monthly, 0)::DECIMAL(10, 2),
       ifnull(rate, 0)::DECIMAL(10, 2), ifnull(overage_fee, 0)::DECIMAL(10, 2), 0, 0, covered, -covered,
       ifnull(covered * rate, 0), if(hours_usage = 'Monthly', ifnull(-covered * overage_fee, 0), 0)
FROM idle
