-- uses: checked_rows
SELECT workbook_id, row_no, try_cast(cell['id'] AS BIGINT) AS id, cell['user_country'] AS user_country,
       cell['user_type'] AS user_type, try_cast(cell['user_type_id'] AS BIGINT) AS user_type_id,
       cell['job_title'] AS job_title
FROM checked_rows
WHERE tab = 'Users' AND is_sound
