-- uses: numbered_bars
WITH marked AS (
    SELECT *, n - row_number() OVER (PARTITION BY ticker, close_px ORDER BY bar_date) AS run,
           n = max(n) OVER (PARTITION BY ticker) AS is_last
    FROM numbered_bars
)
SELECT ticker, min(bar_date) AS start_date, max(bar_date) AS end_date, close_px, count(*) AS bars,
       count(*) FILTER (volume = 0) AS idle_bars, bool_or(is_last) AS ongoing
FROM marked
GROUP BY ticker, close_px, run
HAVING bars >= 10
