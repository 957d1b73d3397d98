-- The usable history of every row of `runs`, which each user of this statement names first.
-- uses: deliveries
WITH last_copies AS (
    FROM runs JOIN deliveries
      ON fetched_utc <= known_at AND bar_date BETWEEN run_date - INTERVAL 24 MONTH AND run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, known_at, origin, ticker, bar_date ORDER BY ingest_seq DESC
    ) = 1
),
long_enough AS (
    FROM last_copies
    WHERE close_px IS NOT NULL AND volume IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_date, known_at, ticker, origin) >= 210
)
SELECT run_date, known_at, ticker, origin, bar_date, high_px, low_px, close_px,
       greatest(volume, 0) AS volume
FROM long_enough
QUALIFY origin = min(origin) OVER (PARTITION BY run_date, known_at, ticker)
