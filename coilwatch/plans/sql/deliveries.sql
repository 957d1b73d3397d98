-- The rows of both bar sources, with NaN and infinite numbers as null.
SELECT origin, ingest_seq, batch_id, ticker, bar_date, fetched_at,
       fetched_at AT TIME ZONE 'UTC' AS fetched_utc,
       if(isfinite(open_px), open_px, NULL) AS open_px,
       if(isfinite(high_px), high_px, NULL) AS high_px,
       if(isfinite(low_px), low_px, NULL) AS low_px,
       if(isfinite(close_px), close_px, NULL) AS close_px,
       if(isfinite(volume), volume, NULL) AS volume,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close
FROM (SELECT 'batch' AS origin, * FROM raw_bars UNION ALL SELECT 'retry', * FROM retry_bars)
