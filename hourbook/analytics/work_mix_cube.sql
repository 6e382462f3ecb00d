-- uses: delivered_work
SELECT grouping(creator_role, assignee_country, task_origin)::INTEGER AS summed_over,
       creator_role, assignee_country, task_origin,
       count(DISTINCT task_id) AS tasks, count(DISTINCT assigned_to_user_id) AS assignees,
       ifnull(sum(hours), 0)::DECIMAL(20, 2) AS hours,
       ifnull(sum(hours) FILTER (is_billable = 1), 0)::DECIMAL(20, 2) AS billable_hours
FROM delivered_work
GROUP BY CUBE (creator_role, assignee_country, task_origin)
HAVING count(*) > 0
