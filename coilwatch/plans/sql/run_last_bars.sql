-- The last bar of every usable ticker in every run, with its indicators.
-- uses: run_bars
WITH ranged AS (
    SELECT *,
           lag(close_px) OVER (PARTITION BY run_date, known_at, ticker ORDER BY bar_date) AS prior,
           CASE WHEN prior IS NOT NULL
                THEN greatest(abs(high_px - low_px), abs(high_px - prior), abs(prior - low_px))
           END AS true_range
    FROM run_bars
),
newest_first AS (
    SELECT run_date, known_at, ticker, origin, max(bar_date) AS bar_date, count(*) AS bars,
           list(close_px ORDER BY bar_date DESC) AS closes,
           list(high_px ORDER BY bar_date DESC) AS highs,
           list(volume ORDER BY bar_date DESC) AS volumes,
           list(true_range ORDER BY bar_date DESC) AS ranges
    FROM ranged
    GROUP BY run_date, known_at, ticker, origin
),
averaged AS (
    SELECT *, [[
        CASE WHEN list_count(ranges[back + 1:]) >= n THEN
            list_sum([x * pow(1 - 1 / n, k) FOR x, k IN ranges[back + 1:]])
            / list_sum([if(x IS NULL, 0, pow(1 - 1 / n, k)) FOR x, k IN ranges[back + 1:]])
        END FOR back IN [1, 2, 3, 4, 5]] FOR n IN [10, 50]
    ] AS atr
    FROM newest_first
)
SELECT run_date, known_at, ticker, origin, bar_date, bars, closes, highs, volumes,
       closes[1] AS close_px, volumes[1] AS volume,
       list_avg(closes[:50]) AS sma_50, list_avg(closes[:200]) AS sma_200,
       atr[1][1] AS prior_atr_10, atr[2][1] AS prior_atr_50,
       len([back FOR back IN [1, 2, 3, 4, 5] IF atr[1][back] < atr[2][back] * (1 - 1e-13)])
           AS vcp_streak,
       list_avg(volumes[:20]) AS vol_sma_20,
       CASE WHEN list_count(highs[2:51]) = 50 THEN list_max(highs[2:51]) END AS resistance_50,
       (closes[1] / nullif(closes[51], 0) - 1) * 100 AS return_50d
FROM averaged
