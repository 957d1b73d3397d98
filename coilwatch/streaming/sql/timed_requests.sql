-- Each /run with its time in India, and the last download by then.
-- uses: chat_commands, deliveries
SELECT update_id, chat_id, sent_at, (sent_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS in_india,
       in_india::DATE AS run_date, coalesce(fetched_utc, TIMESTAMP '-infinity') AS known_at
FROM (FROM chat_commands WHERE command = 'run')
ASOF LEFT JOIN (SELECT DISTINCT fetched_at, fetched_utc FROM deliveries) ON fetched_at <= sent_at
