SELECT DISTINCT last_day(bar_date) AS run_date, TIMESTAMP 'infinity' AS known_at FROM raw_bars
