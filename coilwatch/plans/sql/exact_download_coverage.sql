-- The true counts that the coverage sketches estimate.
-- uses: deliveries
WITH marked AS (
    SELECT fetched_utc::DATE AS fetch_date, ticker, (ticker, bar_date) AS bar,
           close_px IS NOT NULL AND volume IS NOT NULL AS usable
    FROM deliveries
    WHERE origin = 'batch'
)
SELECT fetch_date, count(*) AS row_count, count(DISTINCT ticker) FILTER (usable) AS tickers,
       count(DISTINCT bar) FILTER (usable) AS bars,
       (SELECT count(DISTINCT e.bar) FROM marked e WHERE e.usable AND e.fetch_date <= m.fetch_date)
           AS bars_so_far
FROM marked m
GROUP BY fetch_date
