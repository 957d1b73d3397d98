-- uses: judged_history, numbered_bars
WITH followed AS (
    SELECT s.ticker, s.bar_date, e.bar_date AS exit_date,
           (e.close_px < max(e.close_px) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 3 * s.prior_atr_50) IS TRUE AS stopped,
           (e.n - s.n)::INT AS bars_held, max(e.close_px) OVER w AS peak_close,
           (e.close_px / s.close_px - 1) * 100 AS return_pct
    FROM judged_history s JOIN numbered_bars e ON e.ticker = s.ticker AND e.n >= s.n
    WHERE s.passes
    WINDOW w AS (PARTITION BY s.ticker, s.n ORDER BY e.n)
)
FROM followed
WINDOW whole AS (PARTITION BY ticker, bar_date)
QUALIFY bars_held = coalesce(min(bars_held) FILTER (stopped) OVER whole, max(bars_held) OVER whole)
