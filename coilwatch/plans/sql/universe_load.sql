-- uses: resolved_tokens
SELECT list_name, symbol, row_number() OVER (PARTITION BY list_name ORDER BY token_no) AS pos,
       if(replace(token, '.NS', '') = symbol, symbol, token) AS original, from_bundle
FROM (
    FROM resolved_tokens
    WHERE symbol IS NOT NULL
    QUALIFY token_no = min(token_no) OVER (PARTITION BY list_name, symbol)
)
