-- uses: judged_history
SELECT ticker, bar_date,
       row_number() OVER (
           PARTITION BY bar_date ORDER BY return_50d - benchmark_return_50d DESC, ticker
       )::INT AS day_rank,
       close_px, volume, resistance_50, (volume / vol_sma_20 - 1) * 100 AS volume_spike_pct,
       (close_px / resistance_50 - 1) * 100 AS distance_from_resistance_pct,
       prior_atr_10 / nullif(prior_atr_50, 0) AS atr_ratio,
       return_50d - benchmark_return_50d AS relative_strength
FROM judged_history
WHERE passes
