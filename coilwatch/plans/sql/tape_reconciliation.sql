-- uses: ticks_to_daily_bars, valid_trades, bars_clean
SELECT t.ticker, t.bar_date, t.close_px AS tape_close, t.volume AS tape_volume,
       b.close_px AS bar_close, b.volume AS bar_volume,
       t.volume / nullif(b.volume, 0) AS volume_share,
       CASE WHEN b.close_px IS NOT NULL THEN (
           SELECT count(*)
           FROM valid_trades v
           WHERE v.ticker = t.ticker AND v.trade_date = t.bar_date
             AND (v.price > b.high_px + 0.01 OR v.price < b.low_px - 0.01)
       ) END AS trades_outside
FROM ticks_to_daily_bars t LEFT JOIN bars_clean b ON b.ticker = t.ticker AND b.bar_date = t.bar_date
