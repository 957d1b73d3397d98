-- uses: scores
SELECT ticker, bar_date,
       ['trend', 'contraction', 'strength', 'volume', 'breakout', 'chase'][failed] AS failed_gate,
       [least(close_px, sma_50), vcp_streak, return_50d, volume, close_px, close_px][failed]
           AS actual,
       [sma_200, 3, benchmark_return_50d, greatest(1000000, 1.5 * vol_sma_20), resistance_50,
        resistance_50 * 1.08][failed] AS bound
FROM (
    SELECT *, list_position(
        [trend_ok, contraction_ok, strength_ok, volume_ok, breakout_ok, chase_ok], false
    ) AS failed
    FROM scores
    WHERE ready AND gates_passed = 5
)
