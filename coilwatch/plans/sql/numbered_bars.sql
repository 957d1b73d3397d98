-- Clean bars with their place in the series and the bars around them.
-- uses: bars_clean
SELECT *, row_number() OVER w AS n,
       lag(close_px) OVER w AS previous_close, lag(bar_date) OVER w AS previous_date,
       lead(close_px, 20) OVER w AS close_in_20, lead(bar_date, 20) OVER w AS date_in_20,
       CASE WHEN n > 1 THEN greatest(
           abs(high_px - low_px), abs(high_px - previous_close), abs(previous_close - low_px)
       ) END AS true_range,
       CASE WHEN close_px > 0 AND previous_close > 0
            THEN least(greatest((close_px / previous_close - 1) * 100, -20), 20)
       END AS daily_return
FROM bars_clean
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
