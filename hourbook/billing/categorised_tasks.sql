-- Every task row with its category, and the order type that the category's title names.
SELECT task.*, kind.task_type_category_id AS category_id, category.title,
       CASE WHEN regexp_full_match(lower(category.title), 'type [x1-5]')
            THEN 'Type ' || upper(right(category.title, 1)) END AS order_type
FROM mysql_project_tasks AS task
LEFT JOIN mysql_task_types AS kind ON kind.id = task.task_type_id
LEFT JOIN mysql_task_type_categories AS category ON category.id = kind.task_type_category_id
