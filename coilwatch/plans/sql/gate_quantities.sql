-- The sorted values whose quantiles the sketches estimate.
-- uses: judged_history
WITH measured AS (
    SELECT unnest([strftime(bar_date, '%Y-%m'), 'all']) AS period,
           volume / nullif(vol_sma_20, 0) AS volume_ratio,
           close_px / resistance_50 AS resistance_ratio,
           prior_atr_10 / nullif(prior_atr_50, 0) AS atr_ratio,
           return_50d - benchmark_return_50d AS relative_strength
    FROM judged_history
    WHERE ready
)
SELECT metric, period, list(amount ORDER BY amount) AS amounts
FROM measured
UNPIVOT (amount FOR metric IN (volume_ratio, resistance_ratio, atr_ratio, relative_strength))
GROUP BY metric, period
