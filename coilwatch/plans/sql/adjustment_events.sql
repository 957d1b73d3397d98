-- uses: bars_clean
SELECT ticker, bar_date, lag(bar_date) OVER w AS previous_date,
       lag(adj_close / close_px) OVER w / (adj_close / close_px) AS ratio,
       if(ratio < 0.8 OR ratio > 1.25, 'split', 'dividend') AS kind
FROM bars_clean
WHERE adj_close > 0 AND close_px > 0
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
QUALIFY abs(ratio - 1) > 0.002
