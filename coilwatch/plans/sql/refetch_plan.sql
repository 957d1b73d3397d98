-- uses: bars_clean, session_gaps, bad_price_prints
WITH faults (ticker, starts, ends, missed, bad, incomplete) AS (
    SELECT ticker, gap_start, gap_end, sessions, 0, 0 FROM session_gaps
    UNION ALL
    SELECT ticker, bar_date, bar_date, 0, 1, 0 FROM bad_price_prints
    UNION ALL
    SELECT ticker, bar_date, bar_date, 0, 0, 1 FROM bars_clean
    WHERE high_px IS NULL OR low_px IS NULL
)
SELECT ticker, min(starts) AS first_date, max(ends) AS last_date,
       sum(missed)::BIGINT AS missed_sessions, sum(bad)::BIGINT AS bad_prints,
       sum(incomplete)::BIGINT AS partial_bars,
       ceil(row_number() OVER (ORDER BY min(starts), ticker) / 80)::INT AS batch_no
FROM faults
WHERE ends >= DATE '2023-06-30'
GROUP BY ticker
