-- uses: categorised_tasks order_lines
SELECT task.id AS task_id, order_form_id, rate, (hours * rate::DECIMAL(20, 2))::DECIMAL(28, 4) AS amount
FROM categorised_tasks AS task
LEFT JOIN order_lines AS line ON line.account_id = task.account_id AND line.order_type = task.order_type
    AND rate IS NOT NULL AND approved_at::DATE BETWEEN start_date AND end_date
WHERE is_billable = 1 AND approved_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task.id ORDER BY start_date DESC, order_form_id DESC NULLS LAST, rate DESC) = 1
