WITH paused AS (
    SELECT assigned_to_user_id AS user_id, done_at, hours,
           done_at > lag(done_at) OVER (PARTITION BY assigned_to_user_id ORDER BY done_at) + INTERVAL 48 HOURS AS is_new
    FROM (SELECT DISTINCT * FROM mysql_project_tasks)
    WHERE assigned_to_user_id IS NOT NULL AND done_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY done_at) AS spell FROM paused
)
SELECT user_id, min(done_at) AS first_done_at, max(done_at) AS last_done_at, count(*) AS tasks,
       ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours
FROM numbered
GROUP BY user_id, spell
