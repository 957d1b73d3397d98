-- uses: judged_history, numbered_bars
WITH market AS (FROM numbered_bars WHERE ticker = '^NSEI'),
held AS (
    SELECT s.ticker, s.bar_date, horizon, e.bar_date AS exit_date,
           (e.close_px / s.close_px - 1) * 100 AS return_pct
    FROM (SELECT *, unnest([5, 20, 60]) AS horizon FROM judged_history WHERE passes) s
    LEFT JOIN numbered_bars e ON e.ticker = s.ticker AND e.n = s.n + horizon
)
SELECT h.*, (m1.close_px / nullif(m0.close_px, 0) - 1) * 100 AS benchmark_pct,
       return_pct - benchmark_pct AS excess_pct
FROM held h
ASOF LEFT JOIN market m0 ON m0.bar_date <= h.bar_date
ASOF LEFT JOIN market m1 ON m1.bar_date <= h.exit_date
