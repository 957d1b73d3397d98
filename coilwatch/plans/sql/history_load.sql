-- uses: source_bars
WITH long_enough AS (
    FROM source_bars
    WHERE bar_date BETWEEN DATE '2023-06-30' AND DATE '2025-06-30'
    QUALIFY count(*) OVER (PARTITION BY ticker, origin) >= 210
)
SELECT ticker, bar_date, origin, open_px, high_px, low_px, close_px, volume
FROM long_enough
QUALIFY origin = min(origin) OVER (PARTITION BY ticker)
