-- uses: daily_runs as runs, run_outcomes
SELECT run_date, status, symbols_screened, breakouts, winners,
       [name FOR name IN winners IF NOT list_contains(earlier, name)] AS new_winners
FROM (SELECT *, coalesce(lag(winners) OVER (ORDER BY run_date), []) AS earlier FROM run_outcomes)
