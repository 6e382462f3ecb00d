-- uses: delivered_work
WITH waiting AS (
    SELECT DISTINCT task_id, team_name, is_done_str, hours, due_at,
           DATE '2026-01-01' - if(is_done = 0, created_at, done_at_utc)::DATE AS age
    FROM delivered_work
    WHERE is_done_str IS NOT NULL
)
SELECT team_name, is_done_str,
       CASE WHEN age > 90 THEN 'over 90' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
            WHEN age <= 7 THEN '0-7' ELSE 'unknown' END AS age_bucket,
       count(*) AS tasks, ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours,
       count(*) FILTER (due_at < DATE '2026-01-01') AS overdue
FROM waiting
GROUP BY team_name, is_done_str, age_bucket
