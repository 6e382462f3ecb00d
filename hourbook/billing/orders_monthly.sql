-- uses: order_lines
WITH entries AS (
    SELECT *, trim(unnest(string_split(lookup_months, ',')[1:50]), ' ') AS entry,
           len(string_split(trim(lookup_months, ','), ','))::INTEGER AS month_count,
           (hours_included * 100)::BIGINT AS hundredths
    FROM order_lines
)
SELECT account_id, order_form_id,
       date_trunc('month', DATE '1899-12-30' + try_cast(entry AS INTEGER))::DATE AS order_month,
       month_count, order_type, hours_usage,
       -- Whole hundredths keep the rounding exact; DuckDB divides decimals in floating point.
       (0.01 * CASE hours_usage
           WHEN 'Monthly' THEN hundredths
           WHEN 'Per term' THEN sign(hundredths) * ((2 * abs(hundredths) + month_count) // (2 * month_count))
       END)::DECIMAL(10, 2) AS hours_included_monthly,
       rate, overage_fee
FROM entries
WHERE regexp_full_match(entry, '[0-9]{1,6}')
