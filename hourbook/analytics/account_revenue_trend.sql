-- uses: account_month_revenue
WITH calendar AS (
    SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM account_month_revenue
    WHERE account_id IS NOT NULL AND earned <> 0
    GROUP BY account_id
), series AS (
    SELECT account_id, month, ifnull(earned, 0)::DECIMAL(28, 4) AS revenue
    FROM calendar LEFT JOIN account_month_revenue USING (account_id, month)
)
SELECT *, (revenue - lag(revenue) OVER by_month)::DECIMAL(28, 4) AS change,
       sum(revenue) OVER (by_month ROWS 2 PRECEDING)::DECIMAL(28, 4) AS trailing_3_months,
       sum(revenue) OVER (PARTITION BY account_id, year(month) ORDER BY month)::DECIMAL(28, 4) AS year_to_date
FROM series
WINDOW by_month AS (PARTITION BY account_id ORDER BY month)
