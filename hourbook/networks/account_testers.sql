SELECT account_id, assigned_to_user_id AS user_id, count(DISTINCT id) AS tasks
FROM mysql_project_tasks
WHERE foreign_key_type = 'task_list_response' AND account_id IS NOT NULL AND assigned_to_user_id IS NOT NULL
GROUP BY ALL
