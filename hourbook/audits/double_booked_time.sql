WITH periods AS (
    SELECT DISTINCT id, assigned_to_user_id AS user_id, account_id, epoch_us(starts_at) AS since,
           since + (hours * 3600)::BIGINT * 1000000 AS until
    FROM mysql_project_tasks
    WHERE foreign_key_type = 'time_reporting' AND hours > 0
)
SELECT one.id AS task_id, other.id AS other_task_id, user_id,
       (least(one.until, other.until) - greatest(one.since, other.since)) // 1000000 AS overlap_seconds,
       (one.account_id = other.account_id) IS TRUE AS same_account
FROM periods AS one JOIN periods AS other USING (user_id)
WHERE one.id < other.id AND one.since < other.until AND other.since < one.until
