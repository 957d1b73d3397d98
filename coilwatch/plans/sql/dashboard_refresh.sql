-- uses: daily_screen_run, download_plan, price_history, run_summary
SELECT rank_no, generate_subscripts(dates, 1)::INT AS point_no, symbol,
       unnest(dates) AS chart_date, unnest(closes) AS chart_close,
       volume_spike_pct, distance_from_resistance_pct, atr_ratio, relative_strength,
       universe_size, symbols_screened, breakouts
FROM daily_screen_run
JOIN price_history USING (symbol)
JOIN download_plan USING (ticker)
JOIN run_summary USING (list_name)
WHERE list_name = 'main'
