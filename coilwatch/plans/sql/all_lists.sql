-- Every list that exists or is asked for, and whether it falls back to the bundle.
-- uses: written_tokens
SELECT list_name, list_name NOT IN (SELECT list_name FROM written_tokens) AS from_bundle
FROM (
    SELECT 'main' AS list_name
    UNION SELECT list_name FROM symbol_lines
    UNION SELECT list_name FROM alert_targets
)
