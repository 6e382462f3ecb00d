-- uses: hours_used orders_monthly
WITH RECURSIVE ordered AS (
    SELECT account_id, order_type, order_month AS month, sum(hours_included_monthly)::DECIMAL(20, 2) AS allowance
    FROM orders_monthly
    WHERE account_id IS NOT NULL AND hours_usage = 'Monthly' AND hours_included_monthly > 0
    GROUP BY account_id, order_type, order_month
), booked AS (
    SELECT ordered.*, ifnull(used, 0)::DECIMAL(20, 2) AS used_hours
    FROM ordered LEFT JOIN hours_used USING (account_id, order_type, month)
), settled AS (
    SELECT *, 0::DECIMAL(20, 2) AS carried_in
    FROM booked
    QUALIFY lag(month) OVER (PARTITION BY account_id, order_type ORDER BY month)
        IS DISTINCT FROM month - INTERVAL 1 MONTH
    UNION ALL
    SELECT booked.*, least(greatest(past.allowance + past.carried_in - past.used_hours, 0), 2 * past.allowance)
    FROM settled AS past JOIN booked USING (account_id, order_type)
    WHERE booked.month = past.month + INTERVAL 1 MONTH
)
SELECT *, greatest(used_hours - allowance - carried_in, 0)::DECIMAL(20, 2) AS overage_hours,
       least(greatest(allowance + carried_in - used_hours, 0), 2 * allowance)::DECIMAL(20, 2) AS carried_out
FROM settled
