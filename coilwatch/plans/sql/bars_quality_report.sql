-- uses: deliveries
WITH marked AS (
    SELECT *, ingest_seq < max(ingest_seq) OVER (PARTITION BY ticker, bar_date) AS superseded,
           NOT superseded AND close_px IS NOT NULL AND volume IS NOT NULL AS clean
    FROM deliveries
    WHERE origin = 'batch'
)
SELECT ticker, count(*) AS raw_rows, count(*) FILTER (superseded) AS superseded_rows,
       count(*) FILTER (NOT superseded AND NOT clean) AS blank_rows,
       count(*) FILTER (clean) AS clean_rows,
       count(*) FILTER (clean AND volume < 0) AS negative_volume,
       count(*) FILTER (clean AND open_px + high_px + low_px IS NULL) AS partial_rows,
       count(*) FILTER (clean AND high_px < low_px) AS inverted_rows,
       count(*) FILTER (clean AND close_px <= 0) AS nonpositive_close,
       min(bar_date) FILTER (clean) AS first_date, max(bar_date) FILTER (clean) AS last_date,
       count(*) FILTER (clean AND bar_date BETWEEN DATE '2023-06-30' AND DATE '2025-06-30') < 210
           AS short_history
FROM marked
GROUP BY ticker
