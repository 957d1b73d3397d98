WITH named AS (
    SELECT entry_id,
           upper(regexp_replace(symbol, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS token,
           if(prefix(token, '^'), NULL, regexp_replace(token, '\.NS$', '')) AS bare
    FROM bundled_symbols
),
kept AS (
    SELECT entry_id, token, coalesce(a.resolved, bare, token) AS result
    FROM named LEFT JOIN symbol_aliases a ON a.symbol = bare
    WHERE result <> '' AND NOT EXISTS (FROM excluded_symbols x WHERE x.symbol IN (bare, a.resolved))
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY result)
)
SELECT result AS symbol, row_number() OVER (ORDER BY entry_id) AS pos,
       if(replace(token, '.NS', '') = result, result, token) AS original
FROM kept
