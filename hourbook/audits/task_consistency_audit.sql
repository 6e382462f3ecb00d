WITH verdicts AS (
    SELECT DISTINCT id AS task_id, account_id,
           (is_done IN (0, 1) AND is_approved IN (0, 1) AND is_billable IN (0, 1)) IS NOT TRUE AS bad_flag,
           ifnull(hours, 0) <= 0 AS bad_hours,
           is_approved = 1 AND approved_at IS NULL AS approved_without_time,
           is_approved = 0 AND approved_at IS NOT NULL AS time_without_approval,
           is_approved = 1 AND is_done = 0 AS approved_not_done,
           done_at < starts_at AS done_before_start,
           approved_at < done_at AS approved_before_done,
           approved_by = assigned_to_user_id AS self_approved
    FROM mysql_project_tasks
)
SELECT task_id, rule, account_id
FROM verdicts UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (task_id, account_id))))
WHERE is_broken
