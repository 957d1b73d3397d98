-- The clean bars of each source.
-- uses: deliveries
SELECT origin, ticker, bar_date, open_px, high_px, low_px, close_px,
       greatest(volume, 0) AS volume, adj_close, ingest_seq
FROM (
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY origin, ticker, bar_date ORDER BY ingest_seq DESC) = 1
)
WHERE close_px IS NOT NULL AND volume IS NOT NULL
