-- uses: adjusted_run_bars as run_bars, daily_screen_run
FROM daily_screen_run
