-- uses: deliveries, bars_clean, indicator_table
WITH known AS (
    FROM deliveries
    WHERE origin = 'batch' AND fetched_utc < TIMESTAMP '2025-06-30'
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY ticker, bar_date)
        AND close_px IS NOT NULL AND volume IS NOT NULL
),
tails AS (
    SELECT ticker, bar_date,
           CASE WHEN o.close_px IS NULL THEN 'insert'
                WHEN n.close_px IS NULL THEN 'delete'
                ELSE 'update'
           END AS action
    FROM known o FULL JOIN bars_clean n USING (ticker, bar_date)
    QUALIFY bool_or(
        [o.high_px, o.low_px, o.close_px, greatest(o.volume, 0)]
        IS DISTINCT FROM [n.high_px, n.low_px, n.close_px, n.volume]
    ) OVER (PARTITION BY ticker ORDER BY bar_date)
)
SELECT * EXCLUDE (close_px, volume) FROM tails LEFT JOIN indicator_table USING (ticker, bar_date)
