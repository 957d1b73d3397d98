-- uses: scores
SELECT ticker, bar_date, close_px, list_max(highs[:50]) AS trigger_price,
       trigger_price * 1.08 AS limit_price,
       greatest(1000000, 3 * list_sum(volumes[:19]) / 37) AS trigger_volume
FROM scores
WHERE ready AND trend_ok AND contraction_ok AND strength_ok AND highs[1] IS NOT NULL
