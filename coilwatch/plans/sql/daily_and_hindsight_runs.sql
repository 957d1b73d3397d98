-- uses: daily_runs
FROM daily_runs UNION ALL SELECT run_date, TIMESTAMP 'infinity' FROM daily_runs
