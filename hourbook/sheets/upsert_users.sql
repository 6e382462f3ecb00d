-- uses: load_users_sheet
WITH fresh AS (
    SELECT id, struct_pack(user_country, user_type, user_type_id, job_title) AS new_row
    FROM load_users_sheet
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY workbook_id DESC, row_no DESC) = 1
), held AS (
    SELECT id, list(struct_pack(user_country, user_type, user_type_id, job_title)
                    ORDER BY user_country DESC, user_type DESC, user_type_id DESC, job_title DESC) AS old_rows
    FROM sheets_users
    GROUP BY id
)
SELECT id, unnest(ifnull(new_row, old_rows[1])),
       CASE WHEN fresh.id IS NULL THEN 'kept' WHEN held.id IS NULL THEN 'inserted'
            WHEN list_distinct(old_rows) IS NOT DISTINCT FROM [new_row] THEN 'unchanged' ELSE 'updated' END AS action
FROM fresh FULL JOIN held USING (id)
WHERE id IS NOT NULL
