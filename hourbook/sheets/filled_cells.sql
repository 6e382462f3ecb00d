-- The cells that hold more than Unicode white space.
SELECT * FROM sheet_cells WHERE regexp_matches(value, '[^\t-\r\x{85}\p{Z}]')
