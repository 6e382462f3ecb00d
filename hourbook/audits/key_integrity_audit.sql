WITH links(link, target) AS (
    VALUES ('account_id', 'accounts'), ('project_id', 'projects'), ('task_type_id', 'types'),
           ('test_cycle_id', 'runs'), ('foreign_key', 'responses'), ('created_by', 'users'),
           ('approved_by', 'users'), ('assigned_to_user_id', 'users'), ('team', 'teams')
), targets(target, key) AS (
    SELECT 'accounts', id FROM mysql_accounts
    UNION ALL SELECT 'projects', id FROM mysql_projects
    UNION ALL SELECT 'types', id FROM mysql_task_types
    UNION ALL SELECT 'runs', id FROM mysql_runs
    UNION ALL SELECT 'responses', id FROM mysql_task_list_responses
    UNION ALL SELECT 'users', id FROM sheets_users
    UNION ALL SELECT 'teams', account_id FROM mysql_primary_tms
), checked AS (
    SELECT id, link, key
    FROM (SELECT *, account_id AS team FROM mysql_project_tasks)
    UNPIVOT INCLUDE NULLS (key FOR link IN (account_id, project_id, task_type_id, test_cycle_id, foreign_key,
                                            created_by, approved_by, assigned_to_user_id, team))
    WHERE link <> 'foreign_key' OR foreign_key_type = 'task_list_response'
)
SELECT link, count(id) AS checked_rows, count(id) - count(key) AS null_rows,
       count(key) - count(matches) AS orphan_rows, count(*) FILTER (matches > 1) AS multiplied_rows,
       ifnull(sum(matches - 1), 0)::BIGINT AS extra_rows
FROM links
LEFT JOIN checked USING (link)
LEFT JOIN (SELECT target, key, count(*) AS matches FROM targets GROUP BY ALL) USING (target, key)
GROUP BY link
