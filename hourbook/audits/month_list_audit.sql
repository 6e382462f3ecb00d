WITH parsed AS (
    SELECT *, [trim(entry, ' ') FOR entry IN ifnull(string_split(lookup_months, ','), [])] AS entries,
           ifnull(len(string_split(trim(lookup_months, ','), ',')), 1) AS parts,
           [(ifnull(amount, 0) * 100)::BIGINT FOR amount IN [
               type_x_hours_included, type_1_hours_included, type_2_hours_included,
               type_3_hours_included, type_4_hours_included, type_5_hours_included]] AS hundredths
    FROM sheets_order_forms
), dated AS (
    SELECT *, [date_trunc('month', DATE '1899-12-30' + entry::INTEGER)
               FOR entry IN entries[1:50] IF regexp_full_match(entry, '[0-9]{1,6}')] AS named
    FROM parsed
)
SELECT account_id, order_form_id, len(named)::INTEGER AS used,
       len([entry FOR entry IN entries[51:] IF regexp_full_match(entry, '[0-9]{1,6}')])::INTEGER AS cut_off,
       len([entry FOR entry IN entries IF NOT regexp_full_match(entry, '[0-9]{0,6}')])::INTEGER AS unreadable,
       (len(named) - len(list_distinct(named)))::INTEGER AS repeated,
       CASE WHEN start_date <= end_date THEN len([
           due FOR due IN generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)
           IF NOT list_contains(named, due)])::INTEGER END AS unlisted,
       (0.01 * if(hours_usage = 'Per term', list_sum([
           amount - len(named) * sign(amount) * ((2 * abs(amount) + parts) // (2 * parts)) FOR amount IN hundredths
       ]), 0))::DECIMAL(20, 2) AS lost_hours
FROM dated
