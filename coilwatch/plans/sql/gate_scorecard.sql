-- uses: scores
SELECT ticker, bar_date, close_px, return_50d, benchmark_return_50d, COLUMNS('_ok$'), gates_passed,
       ready, passes
FROM scores
