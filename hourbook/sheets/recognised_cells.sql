-- uses: record_cells
SELECT *, regexp_full_match(value, ' *-?[0-9]{1,18} *') AS is_integer,
       regexp_full_match(value, ' *-?[0-9]+(\.[0-9]+)? *') AS is_decimal,
       regexp_full_match(value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
           AND ifnull(try_cast(value AS DATE) >= DATE '0001-01-01', false) AS is_date
FROM record_cells
