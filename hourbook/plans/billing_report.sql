-- uses: ordered_and_delivered
WITH split AS (
    SELECT *, least(hours_delivered, hours_included_monthly) AS covered, hours_delivered - covered AS beyond
    FROM ordered_and_delivered
)
SELECT * EXCLUDE (side, hours_usage, covered, beyond),
       covered::DECIMAL(20, 2) AS included_hours_billed,
       beyond::DECIMAL(20, 2) AS overage_hours_billed,
       (covered * rate)::DECIMAL(28, 4) AS included_revenue,
       (beyond * if(hours_usage = 'Monthly', overage_fee, 0))::DECIMAL(28, 4) AS overage_revenue
FROM split
