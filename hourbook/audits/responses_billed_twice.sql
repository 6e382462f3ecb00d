WITH charges AS (
    SELECT *, row_number() OVER (PARTITION BY foreign_key ORDER BY approved_at, id) AS place
    FROM (SELECT DISTINCT * FROM mysql_project_tasks)
    WHERE foreign_key_type = 'task_list_response' AND foreign_key IS NOT NULL
      AND is_billable = 1 AND is_done = 1 AND approved_at IS NOT NULL
)
SELECT foreign_key AS response_id, arg_min(id, place) AS first_task_id, count(*) AS tasks,
       count(DISTINCT account_id) AS accounts,
       ifnull(sum(hours) FILTER (place > 1), 0)::DECIMAL(20, 2) AS surplus_hours
FROM charges
GROUP BY foreign_key
HAVING count(*) > 1
