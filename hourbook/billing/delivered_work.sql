-- uses: task_rows_in_scope response_device_lists
WITH people AS (
    SELECT *, coalesce(if(contains(job_title, 'Testing Manager'), 'TM', NULL),
                       if(contains(job_title, 'Testing Coordinator'), 'TC', NULL),
                       if(contains(job_title, 'Engagement Manager'), 'EM', NULL),
                       CASE user_type_id WHEN 3 THEN 'TL' WHEN 1 THEN 'Client' END) AS role
    FROM sheets_users
), lists AS (
    SELECT 'task_list_response' AS foreign_key_type, task_list_response_id AS foreign_key, devices
    FROM response_device_lists
    WHERE task_list_response_id IN (SELECT id FROM mysql_task_list_responses)
)
SELECT account_id, task.id AS task_id, created_at::DATE::TIMESTAMP AS created_at,
       coalesce(creator.role, 'Other') AS creator_role, is_done,
       CASE is_done WHEN 0 THEN 'allocated, not completed'
                    WHEN 1 THEN if(is_approved = 0, 'completed, not approved', NULL) END AS is_done_str,
       if(foreign_key_type = 'time_reporting', starts_at, done_at) AS done_at_utc,
       starts_at AS started_at_utc, due_at, is_approved, approved_at::DATE::TIMESTAMP AS approved_at,
       is_billable, assigned_to_user_id, assignee.user_country AS assignee_country,
       assignee.user_type AS assignee_user_type, team_name, title AS task_type_category,
       foreign_key_type AS task_origin, hours, run.start_date::TIMESTAMP AS r_start_date,
       run.end_date::TIMESTAMP AS r_end_date, devices
FROM task_rows_in_scope AS task
LEFT JOIN mysql_primary_tms USING (account_id)
LEFT JOIN lists USING (foreign_key_type, foreign_key)
LEFT JOIN people AS creator ON creator.id = created_by
LEFT JOIN people AS approver ON approver.id = approved_by
LEFT JOIN people AS assignee ON assignee.id = assigned_to_user_id
LEFT JOIN mysql_runs AS run ON run.id = test_cycle_id
