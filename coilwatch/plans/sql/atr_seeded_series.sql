-- uses: numbered_bars
WITH so_far AS (
    SELECT ticker, bar_date,
           list(true_range) FILTER (true_range IS NOT NULL)
               OVER (PARTITION BY ticker ORDER BY bar_date) AS ranges
    FROM numbered_bars
)
SELECT ticker, bar_date,
       CASE WHEN len(ranges) >= 10 THEN list_reduce(
           [list_avg(ranges[:10])] || ranges[11:], lambda mean, x: (mean * 9 + x) / 10
       ) END AS seeded_atr_10,
       CASE WHEN len(ranges) >= 50 THEN list_reduce(
           [list_avg(ranges[:50])] || ranges[51:], lambda mean, x: (mean * 49 + x) / 50
       ) END AS seeded_atr_50
FROM so_far
