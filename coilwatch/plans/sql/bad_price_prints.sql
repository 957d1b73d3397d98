-- uses: bars_clean
SELECT ticker, bar_date, close_px, median(close_px) OVER around AS local_median,
       CASE WHEN close_px <= 0 THEN 'nonpositive'
            WHEN close_px > 3 * local_median THEN 'spike'
            WHEN 3 * close_px < local_median THEN 'dip'
       END AS finding
FROM bars_clean
WINDOW around AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 3 AND finding IS NOT NULL
