-- uses: scores, history_load
WITH market AS (
    SELECT bar_date,
           (close_px / nullif(lag(close_px, 50) OVER (ORDER BY bar_date), 0) - 1) * 100 AS gain
    FROM history_load
    WHERE ticker = '^NSEI'
)
SELECT s.ticker, s.bar_date,
       (SELECT count(*) FROM market WHERE market.bar_date > s.bar_date)::INT AS sessions_behind,
       benchmark_return_50d, m.gain AS aligned_return_50d, passes,
       (trend_ok AND contraction_ok AND volume_ok AND breakout_ok AND chase_ok
        AND resistance_50 > 0 AND return_50d > m.gain) IS TRUE AS passes_aligned
FROM scores s ASOF LEFT JOIN market m ON m.bar_date <= s.bar_date
WHERE s.bar_date < (SELECT max(bar_date) FROM market)
