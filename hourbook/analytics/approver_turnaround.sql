WITH approvals AS (
    SELECT DISTINCT id, approved_by, hours, if(foreign_key_type = 'time_reporting', starts_at, done_at) AS finished_at,
           (epoch_us(approved_at) - epoch_us(finished_at)) // 1000000 AS wait,
           date_trunc('month', approved_at) > finished_at AS slipped
    FROM mysql_project_tasks
    WHERE approved_by IS NOT NULL AND approved_at >= finished_at
)
SELECT approved_by, count(*) AS tasks, list(wait ORDER BY wait)[ceil(0.5 * tasks)::BIGINT] AS median_seconds,
       list(wait ORDER BY wait)[ceil(0.9 * tasks)::BIGINT] AS p90_seconds, count(*) FILTER (slipped) AS slipped_tasks,
       ifnull(sum(hours) FILTER (slipped), 0)::DECIMAL(20, 2) AS slipped_hours
FROM approvals
GROUP BY approved_by
