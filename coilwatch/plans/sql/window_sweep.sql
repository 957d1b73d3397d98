-- uses: numbered_bars, judged_history
WITH grid AS (
    SELECT k, [20, 50, 200][k // 9 + 1] AS resistance_bars,
           [10, 20, 50][k // 3 % 3 + 1] AS volume_bars, [20, 50, 100][k % 3 + 1] AS return_bars
    FROM range(27) AS numbers(k)
),
varied AS (
    SELECT k, ticker, bar_date,
           CASE WHEN count(high_px) OVER earlier = resistance_bars THEN max(high_px) OVER earlier
           END AS top,
           avg(volume) OVER (w ROWS volume_bars - 1 PRECEDING) AS mean_volume,
           (close_px / nullif(lag(close_px, return_bars) OVER w, 0) - 1) * 100 AS gain
    FROM (SELECT *, unnest(range(27)) AS k FROM numbered_bars) JOIN grid USING (k)
    WINDOW w AS (PARTITION BY k, ticker ORDER BY n),
           earlier AS (
               PARTITION BY k, ticker ORDER BY n
               ROWS BETWEEN resistance_bars PRECEDING AND 1 PRECEDING
           )
),
found AS (
    SELECT v.k, h.ticker, h.passes
    FROM judged_history h
    JOIN varied v ON v.ticker = h.ticker AND v.bar_date = h.bar_date
    JOIN varied m ON m.ticker = '^NSEI' AND m.bar_date = h.benchmark_date AND m.k = v.k
    WHERE trend_ok AND contraction_ok AND v.gain > m.gain
      AND volume > 1000000 AND volume > 1.5 * v.mean_volume
      AND v.top > 0 AND close_px > v.top AND close_px <= v.top * 1.08
)
SELECT resistance_bars, volume_bars, return_bars, count(ticker) AS signals,
       count(DISTINCT ticker) AS tickers, count(*) FILTER (passes) AS shared_with_default
FROM grid LEFT JOIN found USING (k)
GROUP BY ALL
