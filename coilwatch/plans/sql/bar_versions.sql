-- uses: deliveries
WITH openers AS (
    SELECT *, [open_px, high_px, low_px, close_px, volume] AS numbers,
           row_number() OVER w AS copy_no, count(*) OVER (PARTITION BY ticker, bar_date) AS total
    FROM deliveries
    WHERE origin = 'batch'
    WINDOW w AS (PARTITION BY ticker, bar_date ORDER BY ingest_seq)
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER w
)
SELECT ticker, bar_date, (row_number() OVER in_turn)::INT AS version_no, ingest_seq AS from_seq,
       lead(ingest_seq) OVER in_turn AS to_seq, fetched_at AS known_at, close_px, volume,
       coalesce(lead(copy_no) OVER in_turn, total + 1) - copy_no AS copies
FROM openers
WINDOW in_turn AS (PARTITION BY ticker, bar_date ORDER BY ingest_seq)
