-- uses: month_end_runs as runs, run_scores
SELECT run_date, ticker, bar_date, origin, close_px, relative_strength, atr_ratio
FROM run_scores
WHERE passes
