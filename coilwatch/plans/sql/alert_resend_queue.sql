-- uses: alert_dispatch
WITH attempts AS (
    SELECT *, row_number() OVER newest_first AS age,
           count(*) FILTER (http_status < 400) OVER newest_first AS successes_since
    FROM (SELECT DISTINCT * FROM delivery_log)
    WINDOW newest_first AS (
        PARTITION BY target_id, chat_id ORDER BY attempted_at DESC, attempt_id DESC
    )
)
SELECT target_id, chat_id, count(*) FILTER (run_date = DATE '2025-06-30') AS attempts,
       count(*) FILTER (successes_since = 0) AS failures_in_a_row,
       max(http_status) FILTER (age = 1) AS last_status
FROM (SELECT DISTINCT target_id, chat_id FROM alert_dispatch)
LEFT JOIN attempts USING (target_id, chat_id)
GROUP BY target_id, chat_id
HAVING count(*) FILTER (run_date = DATE '2025-06-30' AND http_status < 400) = 0
