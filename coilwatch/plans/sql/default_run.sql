-- The one run of the default settings, which sees every delivery.
SELECT DATE '2025-06-30' AS run_date, TIMESTAMP 'infinity' AS known_at
