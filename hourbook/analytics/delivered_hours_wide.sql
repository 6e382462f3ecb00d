-- uses: delivered_work_monthly
WITH wide AS (
    SELECT account_id, delivered_month AS month,
           sum(hours_delivered) FILTER (title = 'type x') AS type_x_hours,
           sum(hours_delivered) FILTER (title = 'type 1') AS type_1_hours,
           sum(hours_delivered) FILTER (title = 'type 2') AS type_2_hours,
           sum(hours_delivered) FILTER (title = 'type 3') AS type_3_hours,
           sum(hours_delivered) FILTER (title = 'type 4') AS type_4_hours,
           sum(hours_delivered) FILTER (title = 'type 5') AS type_5_hours,
           sum(hours_delivered) FILTER (regexp_full_match(title, 'type [x1-5]') IS NOT TRUE) AS other_hours,
           sum(hours_delivered) AS total_hours
    FROM (SELECT *, lower(task_type_category) AS title FROM delivered_work_monthly)
    GROUP BY ALL
)
SELECT account_id, month, ifnull(COLUMNS('_hours$'), 0)::DECIMAL(20, 2) FROM wide
