-- uses: task_invoice_lines orderable_tasks
SELECT line.account_id, line.month, line.order_type, threshold, task_id, approved_at AS reached_at,
       (hours_before + line.hours)::DECIMAL(20, 2) AS hours_so_far, allowance
FROM (SELECT *, unnest([80, 100]) AS threshold FROM task_invoice_lines) AS line JOIN orderable_tasks USING (task_id)
WHERE allowance > 0 AND hours_so_far >= 0.01 * threshold * allowance
QUALIFY row_number() OVER (PARTITION BY line.account_id, line.month, line.order_type, threshold
                           ORDER BY approved_at, task_id) = 1
