WITH centred AS (
    SELECT *, quantile_disc(hours, 0.5) OVER (PARTITION BY task_type_id) AS median_hours
    FROM (SELECT DISTINCT id AS task_id, task_type_id, hours FROM mysql_project_tasks)
    WHERE task_type_id IS NOT NULL AND hours IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY task_type_id) >= 20
)
SELECT *, quantile_disc(abs(hours - median_hours), 0.5) OVER (PARTITION BY task_type_id)::DECIMAL(11, 2) AS spread
FROM centred
QUALIFY abs(hours - median_hours) > 8 * greatest(spread, 0.25)
