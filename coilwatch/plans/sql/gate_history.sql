-- uses: judged_history
SELECT ticker, bar_date, benchmark_date, benchmark_return_50d, COLUMNS('_ok$'), gates_passed,
       ready, passes
FROM judged_history
