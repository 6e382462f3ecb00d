-- uses: orderable_tasks orders_monthly
WITH granted AS (
    SELECT account_id, order_month AS month, order_type, sum(hours_included_monthly) AS granted_hours
    FROM orders_monthly
    WHERE hours_included_monthly > 0
    GROUP BY ALL
), lines AS (
    SELECT task_id, account_id, month, order_type, hours, ifnull(granted_hours, 0)::DECIMAL(20, 2) AS allowance,
           (sum(hours) OVER (PARTITION BY account_id, month, order_type ORDER BY approved_at, task_id)
               - hours)::DECIMAL(20, 2) AS hours_before
    FROM orderable_tasks LEFT JOIN granted USING (account_id, month, order_type)
    WHERE hours > 0
)
SELECT *, least(greatest(allowance - hours_before, 0), hours)::DECIMAL(10, 2) AS included_hours,
       (hours - included_hours)::DECIMAL(10, 2) AS overage_hours
FROM lines
