-- uses: task_rows_in_scope delivered_work_monthly billing_report
WITH sent AS (
    SELECT id, account_id, date_trunc('month', approved_at)::DATE AS month, hours
    FROM task_rows_in_scope
    WHERE is_billable = 1 AND is_done = 1 AND approved_at IS NOT NULL
), stages AS (
    SELECT account_id, month, hours AS worked FROM (SELECT DISTINCT * FROM sent)
    UNION ALL BY NAME SELECT account_id, month, hours AS sent, id FROM sent
    UNION ALL BY NAME SELECT account_id, delivered_month AS month, hours_delivered AS joined FROM delivered_work_monthly
    UNION ALL BY NAME SELECT account_id, month, hours_delivered AS reported FROM billing_report
), totals AS (
    SELECT account_id, month, ifnull(sum(COLUMNS(['worked', 'sent', 'joined', 'reported'])), 0)
    FROM stages
    GROUP BY account_id, month
    HAVING count(id) > 0
)
SELECT account_id, month, worked::DECIMAL(20, 2) AS worked_hours,
       (sent - worked)::DECIMAL(20, 2) AS from_resent_tasks,
       (joined - sent)::DECIMAL(20, 2) AS from_repeated_lookups,
       (reported - joined)::DECIMAL(20, 2) AS from_overlapping_orders,
       reported::DECIMAL(20, 2) AS reported_hours
FROM totals
