-- uses: bars_clean
WITH calendar AS (SELECT bar_date FROM bars_clean WHERE ticker = '^NSEI'),
expected AS (
    SELECT ticker, c.bar_date
    FROM (SELECT ticker, min(bar_date) AS listed FROM bars_clean GROUP BY ticker)
    JOIN calendar c ON c.bar_date > listed
),
attended AS (
    SELECT ticker, bar_date, close_px,
           count(close_px) OVER (PARTITION BY ticker ORDER BY bar_date) AS bars_so_far
    FROM expected LEFT JOIN bars_clean USING (ticker, bar_date)
)
SELECT ticker, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*)::INT AS sessions,
       gap_end = (SELECT max(c.bar_date) FROM calendar c) AS ongoing
FROM attended
WHERE close_px IS NULL
GROUP BY ticker, bars_so_far
