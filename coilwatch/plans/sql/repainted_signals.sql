-- uses: daily_and_hindsight_runs as runs, run_scores, download_plan
WITH winners AS (
    FROM run_scores SEMI JOIN (FROM download_plan WHERE list_name = 'main') USING (ticker)
    WHERE passes
)
SELECT run_date, ticker,
       CASE WHEN s.bar_date IS NULL THEN 'missed'
            WHEN f.bar_date IS NULL THEN 'withdrawn'
            ELSE 'confirmed'
       END AS verdict,
       s.bar_date AS seen_date, s.close_px AS seen_close,
       f.bar_date AS final_date, f.close_px AS final_close
FROM (FROM winners WHERE isfinite(known_at)) s
FULL JOIN (FROM winners WHERE NOT isfinite(known_at)) f USING (run_date, ticker)
