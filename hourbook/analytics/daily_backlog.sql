-- uses: categorised_tasks
WITH tasks AS (
    SELECT DISTINCT id, title, created_at::DATE AS created_on, approved_at::DATE AS approved_on, hours
    FROM categorised_tasks
    WHERE created_at IS NOT NULL
), calendar AS (
    SELECT title, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT title FROM tasks)
)
SELECT day, calendar.title AS task_type_category, count(id) AS open_tasks,
       ifnull(sum(hours), 0)::DECIMAL(20, 2) AS open_hours
FROM calendar
LEFT JOIN tasks ON tasks.title IS NOT DISTINCT FROM calendar.title
    AND created_on <= day AND day < ifnull(approved_on, DATE 'infinity')
GROUP BY day, calendar.title
