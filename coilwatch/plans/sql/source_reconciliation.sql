-- uses: source_bars
WITH shared AS (
    SELECT ticker, max(first_date) AS first_date, min(last_date) AS last_date
    FROM (
        SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date
        FROM source_bars
        GROUP BY ticker, origin
    )
    GROUP BY ticker
    HAVING count(*) = 2
)
SELECT ticker, bar_date,
       CASE WHEN r.origin IS NULL THEN 'only_batch'
            WHEN b.origin IS NULL THEN 'only_retry'
            WHEN b.close_px <> r.close_px THEN 'close_differs'
            WHEN b.volume <> r.volume THEN 'volume_differs'
       END AS finding,
       b.close_px AS batch_close, r.close_px AS retry_close,
       b.volume AS batch_volume, r.volume AS retry_volume
FROM (FROM source_bars WHERE origin = 'batch') b
FULL JOIN (FROM source_bars WHERE origin = 'retry') r USING (ticker, bar_date)
JOIN shared USING (ticker)
WHERE bar_date BETWEEN first_date AND last_date AND finding IS NOT NULL
