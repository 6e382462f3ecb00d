WITH entries AS (
    SELECT account_id, order_form_id,
           generate_subscripts(string_split(lookup_months, ','), 1)::INTEGER AS position,
           unnest(string_split(lookup_months, ',')) AS entry
    FROM sheets_order_forms
)
SELECT * FROM entries WHERE NOT regexp_full_match(entry, ' *[0-9]{0,6} *')
