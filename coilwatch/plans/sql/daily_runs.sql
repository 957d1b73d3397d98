-- One run at 10:30 UTC on every day with downloads.
SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date,
       run_date + TIME '10:30:00' AS known_at
FROM raw_bars
