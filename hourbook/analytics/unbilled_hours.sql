-- uses: ordered_and_delivered
WITH causes AS (
    SELECT *, 'no_order' AS reason, hours_delivered AS amount FROM ordered_and_delivered WHERE side = 'delivered'
    UNION ALL
    SELECT *, 'no_rate', least(hours_delivered, hours_included_monthly)
    FROM ordered_and_delivered WHERE side = 'both' AND rate = 0
    UNION ALL
    SELECT *, if(hours_usage = 'Monthly', 'no_fee', 'not_monthly'), hours_delivered - hours_included_monthly
    FROM ordered_and_delivered WHERE side = 'both' AND (hours_usage <> 'Monthly' OR overage_fee = 0)
)
SELECT month, task_type, reason, sum(amount)::DECIMAL(20, 2) AS hours, count(DISTINCT account_id) AS accounts
FROM causes
WHERE amount > 0
GROUP BY month, task_type, reason
