-- uses: orders_monthly delivered_work_monthly
WITH ordered AS (
    SELECT *, order_month AS month, lower(order_type) AS type_key FROM orders_monthly
), worked AS (
    SELECT *, delivered_month AS month, lower(task_type_category) AS type_key FROM delivered_work_monthly
)
SELECT account_id, month, ifnull(order_type, task_type_category) AS task_type,
       CASE WHEN order_type IS NULL THEN 'delivered' WHEN delivered_month IS NULL THEN 'ordered' ELSE 'both' END
           AS side,
       ifnull(hours_usage, '') AS hours_usage,
       ifnull(hours_included_monthly, 0)::DECIMAL(10, 2) AS hours_included_monthly,
       ifnull(rate, 0)::DECIMAL(10, 2) AS rate,
       ifnull(overage_fee, 0)::DECIMAL(10, 2) AS overage_fee,
       ifnull(hours_delivered, 0)::DECIMAL(20, 2) AS hours_delivered,
       ifnull(tasks_delivered, 0) AS tasks_delivered
FROM ordered FULL JOIN worked USING (account_id, month, type_key)
