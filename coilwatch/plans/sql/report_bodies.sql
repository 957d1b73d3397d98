-- uses: run_summary, watchlist_screen_runs
SELECT list_name, breakouts,
       E'🗓 _As of 30 Jun 2025, 16:00 IST_\n\n' || CASE
           WHEN breakouts = 0 THEN E'⚪ *No breakouts today*\n\n'
               || 'No NSE symbols passed all 6 quantitative gates on the latest session.'
           ELSE '🟢 *' || breakouts || E' Breakout(s) Found*\n\n' || string_agg(concat_ws(
               E'\n',
               repeat('━', 16),
               '🚀 *' || symbol || '*  |  Close ₹' || close_px,
               '📈 Vol Spike: *+' || volume_spike_pct || '%* vs 20d avg',
               '🎯 Above Resistance: *+' || distance_from_resistance_pct
                   || '%*  (R50 ₹' || resistance_50 || ')',
               '📉 ATR Ratio (10/50): *' || atr_ratio || '*',
               '💪 Rel Strength vs Nifty: *+' || relative_strength || E'%*\n\n'
           ), '' ORDER BY rank_no)
               || '_All 6 gates passed: Trend · VCP · RS · Volume · Breakout · Anti-chase_'
       END AS body
FROM run_summary LEFT JOIN watchlist_screen_runs USING (list_name)
WHERE status = 'ok'
GROUP BY list_name, breakouts
