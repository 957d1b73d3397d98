-- uses: deliveries
SELECT ticker, bar_date, ingest_seq, open_px, high_px, low_px, close_px,
       if(volume < 0, 0, volume) AS volume, close_px IS NULL OR volume IS NULL AS withdrawn,
       count(*) OVER bar AS deliveries, min(fetched_at) OVER bar AS first_fetched_at
FROM deliveries
WHERE origin = 'batch'
WINDOW bar AS (PARTITION BY ticker, bar_date)
QUALIFY ingest_seq = max(ingest_seq) OVER bar
