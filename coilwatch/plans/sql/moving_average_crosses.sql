-- uses: indicator_table
WITH crosses AS (
    SELECT *, if(sma_50 > sma_200, 'up', 'down') AS direction,
           row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS bars_left
    FROM indicator_table
    WHERE sma_200 IS NOT NULL
    QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, bar_date, direction, sma_50, sma_200,
       (bars_left - lead(bars_left, 1, 0) OVER w)::INT AS bars_lasted,
       lead(bar_date) OVER w AS next_cross_date
FROM crosses
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
