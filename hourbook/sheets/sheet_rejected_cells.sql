-- uses: checked_cells
SELECT * FROM checked_cells WHERE reason IS NOT NULL
