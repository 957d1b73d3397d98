-- uses: numbered_bars, bars_clean
WITH market AS (FROM bars_clean WHERE ticker = '^NSEI' AND close_px > 0),
pairs AS (
    SELECT b.ticker, b.bar_date, b.daily_return AS y,
           least(greatest((m1.close_px / m0.close_px - 1) * 100, -20), 20) AS x
    FROM numbered_bars b
    JOIN market m0 ON m0.bar_date = b.previous_date
    JOIN market m1 ON m1.bar_date = b.bar_date
    WHERE b.ticker <> '^NSEI' AND b.daily_return IS NOT NULL
)
SELECT ticker, bar_date,
       CASE WHEN min(x) OVER w < max(x) OVER w THEN regr_slope(y, x) OVER w END AS beta,
       CASE WHEN beta IS NOT NULL THEN regr_intercept(y, x) OVER w END AS alpha
FROM pairs
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING)
QUALIFY count(*) OVER w = 50
