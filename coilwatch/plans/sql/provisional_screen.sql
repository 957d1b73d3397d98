-- uses: provisional_bars as run_bars, run_scores
SELECT ticker, bar_date, close_px, volume, resistance_50, trend_ok, contraction_ok, strength_ok,
       volume_ok, breakout_ok, chase_ok, gates_passed, ready, passes
FROM run_scores
WHERE bar_date > run_date
