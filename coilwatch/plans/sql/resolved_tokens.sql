-- The tokens of every list, bundled ones included, after one rename and the exclusions.
-- uses: written_tokens, all_lists
WITH tokens AS (
    SELECT list_name, false AS from_bundle, token_no, token FROM written_tokens
    UNION ALL
    SELECT list_name, true, entry_id,
           upper(regexp_replace(symbol, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    FROM all_lists JOIN bundled_symbols ON from_bundle
),
named AS (
    SELECT *, if(prefix(token, '^'), NULL, regexp_replace(token, '\.NS$', '')) AS bare FROM tokens
),
checked AS (
    SELECT named.*, a.resolved, (a.resolved <> bare) IS TRUE AS aliased,
           EXISTS (FROM excluded_symbols x WHERE x.symbol IN (bare, a.resolved)) AS is_excluded
    FROM named LEFT JOIN symbol_aliases a ON a.symbol = bare
)
SELECT *, CASE WHEN NOT is_excluded THEN nullif(coalesce(resolved, bare, token), '') END AS symbol
FROM checked
