-- uses: categorised_tasks
SELECT *
FROM categorised_tasks
WHERE account_id IN (SELECT id FROM mysql_accounts)
  AND (project_id IS NULL OR project_id IN (SELECT id FROM mysql_projects WHERE managed_by_user = 0))
  AND category_id NOT IN (5, 9, 15)
  AND (is_approved = 0 OR year(approved_at) >= 2024)
