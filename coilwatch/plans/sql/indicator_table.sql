-- Averages that differ only by rounding noise are equal, and so no contraction.
-- uses: numbered_bars, atr_series
SELECT ticker, bar_date, close_px, volume,
       CASE WHEN n >= 50 THEN avg(close_px) OVER (w ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN n >= 200 THEN avg(close_px) OVER (w ROWS 199 PRECEDING) END AS sma_200,
       lag(atr_10) OVER w AS prior_atr_10,
       lag(atr_50) OVER w AS prior_atr_50,
       CASE WHEN n >= 5 THEN count(*) FILTER (atr_10 < atr_50 * (1 - 1e-13))
           OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
       END::INT AS vcp_streak,
       CASE WHEN n >= 20 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS vol_sma_20,
       CASE WHEN count(high_px) OVER earlier = 50 THEN max(high_px) OVER earlier END
           AS resistance_50,
       (close_px / nullif(lag(close_px, 50) OVER w, 0) - 1) * 100 AS return_50d
FROM numbered_bars JOIN atr_series USING (ticker, bar_date)
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
       earlier AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
