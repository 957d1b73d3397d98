-- uses: universe_load
WITH named AS (
    SELECT list_name, pos, symbol AS listed, regexp_replace(symbol, '(\.NS){1,2}$', '') AS bare
    FROM universe_load
),
equities AS (
    SELECT list_name,
           CASE WHEN prefix(listed, '^') THEN listed
                WHEN NOT EXISTS (FROM excluded_symbols x WHERE x.symbol IN (bare, a.resolved))
                    THEN nullif(coalesce(a.resolved, bare), '') || '.NS'
           END AS ticker,
           pos
    FROM named LEFT JOIN symbol_aliases a ON a.symbol = bare
),
wanted AS (
    SELECT list_name, ticker, min(pos) AS place FROM equities WHERE ticker <> '^NSEI' GROUP BY ALL
    UNION
    SELECT list_name, '^NSEI', NULL FROM equities WHERE ticker <> '^NSEI'
)
SELECT list_name, ticker,
       row_number() OVER (PARTITION BY list_name ORDER BY place NULLS LAST) AS pos,
       ((pos + 79) // 80)::INT AS batch_no, place IS NULL AS is_benchmark
FROM wanted
