-- uses: deliveries
WITH marked AS (
    SELECT *, close_px IS NULL OR volume IS NULL AS blank,
           ingest_seq = min(if(blank, NULL, ingest_seq)) OVER (PARTITION BY ticker, bar_date)
               AS is_new
    FROM deliveries
    WHERE origin = 'batch'
)
SELECT batch_id, min(fetched_at) AS fetched_at, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, count(*) FILTER (blank) AS blank_rows,
       count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (is_new AND fetched_utc > bar_date + TIME '10:30:00') AS late_rows,
       bool_or(ticker = '^NSEI' AND NOT blank) AS has_benchmark
FROM marked
GROUP BY batch_id
