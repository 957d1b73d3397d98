-- uses: indicator_table
WITH marked AS (
    SELECT *, (prior_atr_10 < prior_atr_50 * (1 - 1e-13)) IS TRUE AS tight,
           row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS age
    FROM indicator_table
    WHERE ticker <> '^NSEI'
)
SELECT ticker, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*)::INT AS bars,
       min(prior_atr_10 / prior_atr_50) AS tightest_ratio,
       min(bar_date) FILTER (close_px > resistance_50) AS breakout_date, min(age) = 1 AS ongoing
FROM (
    SELECT *, age - row_number() OVER (PARTITION BY ticker ORDER BY age) AS episode
    FROM marked
    WHERE tight
)
GROUP BY ticker, episode
