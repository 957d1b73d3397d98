SELECT target_id, run_date, count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT chat_id) AS chats,
       count(DISTINCT chat_id) FILTER (http_status < 400) AS chats_reached,
       chats_reached > 0 AS sent,
       min(attempted_at) FILTER (http_status < 400) AS first_success_at
FROM delivery_log
GROUP BY target_id, run_date
