-- uses: tidy_devices
WITH names AS (
    SELECT regexp_replace(device, ' +', ' ', 'g') AS name, regexp_replace(device, '[^0-9]', '', 'g') AS digits,
           count(*) AS uses
    FROM tidy_devices
    GROUP BY ALL
), compared AS (
    SELECT rare.name, rare.uses, common.name AS original, common.uses AS original_uses
    FROM names AS rare JOIN names AS common USING (digits)
    WHERE common.uses >= 10 * rare.uses AND abs(length(common.name) - length(rare.name)) <= 1
), aligned AS (
    -- DuckDB's edit distance counts bytes, so the first differing character is found by hand.
    SELECT *, list_min([i FOR i IN range(1, length(name) + 2) IF name[i] <> original[i]]) AS slip FROM compared
)
SELECT name, uses, original, original_uses
FROM aligned
WHERE name[slip + 1:] IN (original[slip:], original[slip + 1:]) OR name[slip:] = original[slip + 1:]
QUALIFY row_number() OVER (PARTITION BY name ORDER BY original_uses DESC, original) = 1
