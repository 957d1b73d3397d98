-- What every run finds for the default list.
-- uses: run_scores, run_last_bars, download_plan, universe_load
WITH listed AS (
    FROM run_scores SEMI JOIN (FROM download_plan WHERE list_name = 'main') USING (ticker)
),
counted AS (
    SELECT run_date, known_at, count(ticker) AS symbols_screened,
           count(*) FILTER (passes) AS breakouts,
           coalesce(list(
               symbol ORDER BY printf('%.2f', relative_strength)::DOUBLE DESC, symbol, ticker
           ) FILTER (passes), []) AS winners
    FROM runs LEFT JOIN listed USING (run_date, known_at)
    GROUP BY run_date, known_at
)
SELECT run_date, known_at,
       CASE WHEN NOT EXISTS (FROM universe_load WHERE list_name = 'main') THEN 'no_symbols'
            WHEN symbols_screened = 0 THEN 'no_data'
            WHEN ticker IS NULL THEN 'no_benchmark'
            ELSE 'ok'
       END AS status,
       symbols_screened, breakouts, winners
FROM counted LEFT JOIN (FROM run_last_bars WHERE ticker = '^NSEI') USING (run_date, known_at)
