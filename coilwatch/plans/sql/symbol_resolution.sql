-- uses: resolved_tokens
SELECT list_name, token_no, token, symbol,
       CASE WHEN is_excluded THEN 'excluded'
            WHEN symbol IS NULL THEN 'empty'
            WHEN token_no > min(token_no) OVER (PARTITION BY list_name, symbol) THEN 'repeat'
            WHEN aliased THEN 'aliased'
            ELSE 'kept'
       END AS outcome
FROM resolved_tokens
WHERE NOT from_bundle
