-- Each of the 36 default threshold settings with its signals, or with nulls if it has none.
-- uses: judged_history
WITH grid AS (
    SELECT [1.5, 1.8, 2.5][k // 12 + 1]::DOUBLE AS volume_multiple,
           [1.05, 1.08][k // 6 % 2 + 1]::DOUBLE AS chase_limit,
           [0, 1000000][k // 3 % 2 + 1]::BIGINT AS volume_floor, [1, 3, 5][k % 3 + 1] AS min_streak
    FROM range(36) AS numbers(k)
)
SELECT grid.*, ticker, bar_date, date_in_20, close_in_20 > close_px AS won
FROM grid
LEFT JOIN (FROM judged_history WHERE ready AND trend_ok AND strength_ok AND breakout_ok)
       ON vcp_streak >= min_streak AND volume > volume_floor
      AND volume > volume_multiple * vol_sma_20 AND close_px <= resistance_50 * chase_limit
