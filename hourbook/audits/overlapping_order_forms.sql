-- uses: orders_monthly delivered_hours_wide
WITH listed AS (
    SELECT account_id, order_month AS month, count(*) AS entries,
           list_sort(list_distinct(list(order_form_id))) AS order_form_ids
    FROM orders_monthly
    WHERE order_type = 'Type X' AND account_id IS NOT NULL
    GROUP BY account_id, order_month
)
SELECT listed.*, ((entries - 1) * ifnull(total_hours - other_hours, 0))::DECIMAL(20, 2) AS repeated_hours
FROM listed LEFT JOIN delivered_hours_wide USING (account_id, month)
WHERE entries > 1
