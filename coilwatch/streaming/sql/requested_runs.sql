-- uses: timed_requests
SELECT DISTINCT run_date, known_at FROM timed_requests
