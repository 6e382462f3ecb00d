WITH windowed AS (
    SELECT account_id, hours, created_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM (SELECT DISTINCT * FROM mysql_project_tasks)
    WHERE created_at IS NOT NULL
)
SELECT window_start, team_name, count(*) AS tasks, ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours
FROM windowed
LEFT JOIN (SELECT account_id, min(team_name) AS team_name FROM mysql_primary_tms GROUP BY ALL) USING (account_id)
GROUP BY window_start, team_name
