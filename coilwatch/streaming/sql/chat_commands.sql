-- Each message that starts with a slash once, with the word after the slash.
SELECT DISTINCT update_id, chat_id, sent_at,
       regexp_extract(body, '^/([^@\pZ\t-\r\x85]*)', 1) AS command
FROM bot_messages
WHERE prefix(body, '/')
