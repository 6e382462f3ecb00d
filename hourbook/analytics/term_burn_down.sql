-- uses: orderable_tasks order_lines
WITH budgets AS (
    SELECT *
    FROM order_lines
    WHERE hours_usage = 'Per term' AND hours_included > 0 AND start_date <= end_date
      AND account_id IS NOT NULL AND order_form_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, order_form_id, order_type
                               ORDER BY hours_included DESC, start_date DESC, end_date DESC) = 1
), charges AS (
    SELECT budgets.*, approved_at, hours,
           sum(hours) OVER (PARTITION BY budgets.account_id, order_form_id, budgets.order_type
                            ORDER BY approved_at) AS so_far
    FROM budgets
    LEFT JOIN orderable_tasks AS task ON hours > 0 AND task.account_id = budgets.account_id
        AND task.order_type = budgets.order_type AND approved_at::DATE BETWEEN start_date AND end_date
)
SELECT account_id, order_form_id, order_type, hours_included AS budget_hours,
       ifnull(sum(hours), 0)::DECIMAL(20, 2) AS used_hours,
       (hours_included - used_hours)::DECIMAL(20, 2) AS remaining_hours,
       min(approved_at::DATE) FILTER (so_far >= hours_included) AS exhausted_on
FROM charges
GROUP BY account_id, order_form_id, order_type, hours_included
