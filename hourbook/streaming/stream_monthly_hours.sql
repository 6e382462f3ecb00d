SELECT account_id, date_trunc('month', approved_at)::DATE AS month, count(*) AS tasks,
       ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours, max(approved_at) AS last_approved_at
FROM (SELECT DISTINCT * FROM mysql_project_tasks)
WHERE is_billable = 1 AND is_done = 1 AND approved_at IS NOT NULL
GROUP BY account_id, month
