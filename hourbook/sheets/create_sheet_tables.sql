-- uses: declared_columns
WITH users AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM sheets_users
    WHERE (length(user_country) > 1000 OR length(user_type) > 100 OR length(job_title) > 100) IS NOT TRUE
), forms AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM sheets_order_forms
    WHERE (length(lookup_months) > 1024 OR length(type) > 100 OR length(hours_usage) > 100) IS NOT TRUE
), counts AS (
    FROM users UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    FROM forms UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT table_name, column_name, position, max_length, row_count, filled_count
FROM declared_columns JOIN counts USING (column_name)
