-- uses: task_rows_in_scope
SELECT DISTINCT id AS task_id, account_id, date_trunc('month', approved_at)::DATE AS month, order_type,
       approved_at, hours
FROM task_rows_in_scope
WHERE is_billable = 1 AND is_done = 1 AND approved_at IS NOT NULL AND order_type IS NOT NULL
