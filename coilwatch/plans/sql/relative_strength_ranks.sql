-- uses: indicator_table
WITH ranked AS (
    SELECT ticker, bar_date, return_50d, count(*) OVER (PARTITION BY bar_date) AS peers,
           rank() OVER (PARTITION BY bar_date ORDER BY return_50d DESC) AS strength_rank,
           100 * (rank() OVER (PARTITION BY bar_date ORDER BY return_50d) - 1)
               / nullif(peers - 1, 0) AS percentile
    FROM indicator_table
    WHERE ticker <> '^NSEI' AND return_50d IS NOT NULL
)
SELECT *, lag(strength_rank, 20) OVER (PARTITION BY ticker ORDER BY bar_date) - strength_rank
           AS rank_gain
FROM ranked
