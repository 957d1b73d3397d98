-- The default run's history at adjusted prices.
-- uses: default_run as runs, source_bars, history_load
SELECT run_date, known_at, h.ticker, h.origin, h.bar_date,
       coalesce(s.adj_close / s.close_px, 1) AS factor, h.high_px * factor AS high_px,
       h.low_px * factor AS low_px, h.close_px * factor AS close_px, h.volume
FROM runs JOIN history_load h ON h.bar_date <= run_date
ASOF LEFT JOIN (FROM source_bars WHERE adj_close > 0 AND close_px > 0) s
  ON s.ticker = h.ticker AND s.origin = h.origin AND s.bar_date <= h.bar_date
