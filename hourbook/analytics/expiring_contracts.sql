WITH last_forms AS (
    SELECT * FROM sheets_order_forms QUALIFY end_date = max(end_date) OVER (PARTITION BY account_id)
), recent AS (
    SELECT account_id, sum(hours) AS worked
    FROM (SELECT DISTINCT * FROM mysql_project_tasks)
    WHERE is_billable = 1 AND is_done = 1 AND DATE '2026-01-01' - approved_at::DATE BETWEEN 1 AND 90
    GROUP BY account_id
)
SELECT account_id, end_date AS last_end_date, (end_date - DATE '2026-01-01')::INTEGER AS days_left,
       list_sort(list_distinct(list(order_form_id))) AS order_form_ids,
       ifnull(max(worked), 0)::DECIMAL(20, 2) AS recent_hours
FROM last_forms LEFT JOIN recent USING (account_id)
WHERE account_id IS NOT NULL AND days_left BETWEEN 0 AND 89
GROUP BY account_id, end_date
