-- uses: categorised_tasks
SELECT account_id,
       CASE WHEN account.id IS NULL THEN 'no_account'
            WHEN project_id IS NOT NULL AND managed_by_user IS DISTINCT FROM 0 THEN 'managed_project'
            WHEN category_id IS NULL THEN 'no_category'
            WHEN category_id IN (5, 9, 15) THEN 'excluded_category'
            WHEN (is_approved = 0 OR year(approved_at) >= 2024) IS NOT TRUE THEN 'out_of_period'
            WHEN approved_at IS NULL THEN 'not_approved'
            WHEN is_done IS DISTINCT FROM 1 THEN 'not_done'
            WHEN is_billable IS DISTINCT FROM 1 THEN 'not_billable'
            ELSE 'billed' END AS outcome,
       count(*) AS tasks, ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours
FROM (SELECT DISTINCT * FROM categorised_tasks)
LEFT JOIN mysql_accounts AS account ON account.id = account_id
LEFT JOIN mysql_projects AS project ON project.id = project_id
GROUP BY account_id, outcome
