-- uses: delivered_work
SELECT account_id, date_trunc('month', approved_at)::DATE AS delivered_month, task_type_category,
       count(DISTINCT task_id) AS tasks_delivered, sum(hours)::DECIMAL(20, 2) AS hours_delivered
FROM delivered_work
WHERE is_billable = 1 AND is_done = 1 AND approved_at IS NOT NULL
GROUP BY ALL
