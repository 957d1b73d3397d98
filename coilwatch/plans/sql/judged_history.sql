-- Every equity bar from its ticker's 210th on, with indicators, verdict and 20-bar outcome.
-- uses: indicator_table, numbered_bars
SELECT i.*, b.n, b.close_in_20, b.date_in_20,
       m.bar_date AS benchmark_date, m.return_50d AS benchmark_return_50d,
       (i.close_px > i.sma_200 AND i.sma_50 > i.sma_200) IS TRUE AS trend_ok,
       (i.vcp_streak >= 3) IS TRUE AS contraction_ok,
       (i.return_50d > m.return_50d) IS TRUE AS strength_ok,
       (i.volume > 1000000 AND i.volume > 1.5 * i.vol_sma_20) IS TRUE AS volume_ok,
       (i.close_px > i.resistance_50) IS TRUE AS breakout_ok,
       (i.close_px <= i.resistance_50 * 1.08) IS TRUE AS chase_ok,
       trend_ok::INT + contraction_ok::INT + strength_ok::INT + volume_ok::INT + breakout_ok::INT
           + chase_ok::INT AS gates_passed,
       (i.resistance_50 > 0) IS TRUE
           AND i.sma_200 + i.prior_atr_50 + i.return_50d + m.return_50d IS NOT NULL AS ready,
       ready AND gates_passed = 6 AS passes
FROM indicator_table i
JOIN numbered_bars b ON b.ticker = i.ticker AND b.bar_date = i.bar_date
ASOF LEFT JOIN (FROM indicator_table WHERE ticker = '^NSEI') m ON m.bar_date <= i.bar_date
WHERE b.n >= 210 AND i.ticker <> '^NSEI'
