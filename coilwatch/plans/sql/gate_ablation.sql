-- uses: judged_history
WITH outcomes AS (
    SELECT ticker, least(greatest((close_in_20 / close_px - 1) * 100, -50), 50) AS gain,
           trend_ok::INT + 2 * contraction_ok::INT + 4 * strength_ok::INT + 8 * volume_ok::INT
               + 16 * breakout_ok::INT + 32 * chase_ok::INT AS passed
    FROM judged_history
    WHERE ready AND close_px > 0 AND close_in_20 IS NOT NULL
)
SELECT mask::INT AS gate_mask, count(ticker) AS cases, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (gain > 0) AS wins, avg(gain) AS mean_return
FROM range(64) AS masks(mask) LEFT JOIN outcomes ON passed & mask = mask
GROUP BY mask
