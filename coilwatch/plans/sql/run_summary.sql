-- uses: all_lists, resolved_tokens, download_plan, scores, history_load
WITH named AS (
    SELECT list_name, l.from_bundle,
           if(l.from_bundle, count(token), count(DISTINCT token)) AS listed,
           count(DISTINCT symbol) AS universe_size
    FROM all_lists l LEFT JOIN resolved_tokens USING (list_name)
    GROUP BY list_name, l.from_bundle
),
screened AS (
    SELECT list_name, count(ticker) AS requested, count(passes) AS symbols_screened,
           count(*) FILTER (passes) AS breakouts,
           (SELECT count(*) FROM history_load h WHERE h.ticker = '^NSEI') AS benchmark_rows
    FROM all_lists
    LEFT JOIN (FROM download_plan WHERE NOT is_benchmark) USING (list_name)
    LEFT JOIN scores USING (ticker)
    GROUP BY list_name
)
SELECT list_name,
       CASE WHEN universe_size = 0 THEN 'no_symbols'
            WHEN symbols_screened = 0 THEN 'no_data'
            WHEN benchmark_rows = 0 THEN 'no_benchmark'
            ELSE 'ok'
       END AS status,
       from_bundle, listed, universe_size, requested, symbols_screened,
       requested - symbols_screened AS missing, breakouts, benchmark_rows
FROM named JOIN screened USING (list_name)
