-- uses: billing_report
SELECT (3 - bit_count(grouping(team_name, year, task_type)))::INTEGER AS level, team_name, year, task_type,
       count(DISTINCT account_id) AS accounts, sum(hours_delivered)::DECIMAL(20, 2) AS hours_delivered,
       sum(included_revenue)::DECIMAL(28, 4) AS included_revenue,
       sum(overage_revenue)::DECIMAL(28, 4) AS overage_revenue
FROM (SELECT *, year(month)::INTEGER AS year FROM billing_report)
LEFT JOIN (SELECT account_id, min(team_name) AS team_name FROM mysql_primary_tms GROUP BY ALL) USING (account_id)
GROUP BY ROLLUP (team_name, year, task_type)
