-- The default run's history, continued by the bars that trades give for the days after it.
-- uses: default_run as runs, history_load, ticks_to_daily_bars
SELECT run_date, known_at, ticker, 'any' AS origin, bar_date, high_px, low_px, close_px, volume
FROM runs JOIN history_load ON bar_date <= run_date
UNION ALL
SELECT run_date, known_at, ticker, 'any' AS origin, bar_date, high_px, low_px, close_px, volume
FROM runs JOIN ticks_to_daily_bars ON bar_date > run_date
WHERE ticker <> '^NSEI' AND ticker IN (SELECT ticker FROM history_load)
