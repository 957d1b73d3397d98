-- uses: bars_clean
SELECT b.ticker, b.bar_date, coalesce(s.adj_close / s.close_px, 1) AS factor,
       b.open_px * factor AS open_px, b.high_px * factor AS high_px, b.low_px * factor AS low_px,
       b.close_px * factor AS close_px, b.volume
FROM bars_clean b
ASOF LEFT JOIN (FROM bars_clean WHERE adj_close > 0 AND close_px > 0) s
  ON s.ticker = b.ticker AND s.bar_date <= b.bar_date
