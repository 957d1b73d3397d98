-- The verdict on every usable equity in every run.
-- uses: run_last_bars
SELECT i.*, m.return_50d AS benchmark_return_50d,
       i.return_50d - m.return_50d AS relative_strength,
       i.prior_atr_10 / nullif(i.prior_atr_50, 0) AS atr_ratio,
       if(suffix(i.ticker, '.NS'), i.ticker[:-4], ltrim(i.ticker, '^')) AS symbol,
       i.close_px > i.sma_200 AND i.sma_50 > i.sma_200 AS trend_ok,
       i.vcp_streak >= 3 AS contraction_ok,
       (i.return_50d > m.return_50d) IS TRUE AS strength_ok,
       i.volume > 1000000 AND i.volume > 1.5 * i.vol_sma_20 AS volume_ok,
       (i.close_px > i.resistance_50) IS TRUE AS breakout_ok,
       (i.close_px <= i.resistance_50 * 1.08) IS TRUE AS chase_ok,
       trend_ok::INT + contraction_ok::INT + strength_ok::INT + volume_ok::INT + breakout_ok::INT
           + chase_ok::INT AS gates_passed,
       (i.resistance_50 > 0) IS TRUE AND i.prior_atr_50 + relative_strength IS NOT NULL AS ready,
       ready AND gates_passed = 6 AS passes
FROM run_last_bars i
LEFT JOIN (FROM run_last_bars WHERE ticker = '^NSEI') m
       ON m.run_date = i.run_date AND m.known_at = i.known_at
WHERE i.ticker <> '^NSEI'
