WITH named AS (
    SELECT test_cycle_id, count(DISTINCT description) AS devices
    FROM mysql_project_tasks JOIN mysql_task_list_response_devices ON task_list_response_id = foreign_key
    WHERE foreign_key_type = 'task_list_response' AND foreign_key IN (SELECT id FROM mysql_task_list_responses)
    GROUP BY ALL
)
SELECT run.id AS run_id, count(task.id) AS tasks, count(DISTINCT assigned_to_user_id) AS assignees,
       ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours,
       count(*) FILTER (done_at::DATE < start_date OR done_at::DATE > end_date) AS done_outside,
       ifnull(max(named.devices), 0) AS devices
FROM mysql_runs AS run
LEFT JOIN (SELECT DISTINCT * FROM mysql_project_tasks) AS task ON task.test_cycle_id = run.id
LEFT JOIN named ON named.test_cycle_id = run.id
GROUP BY run.id
