-- The chat entries of every target with a usable token.
WITH sending AS (
    SELECT target_id, list_name, list_filter([
        regexp_replace(chat, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR chat IN string_split(chat_ids, ',')
    ], lambda chat: chat <> '') AS chats
    FROM alert_targets
    WHERE regexp_matches(bot_token, '[^\pZ\t-\r\x85]') AND NOT contains(lower(bot_token), 'your_')
)
SELECT target_id, generate_subscripts(chats, 1)::INT AS chat_no, unnest(chats) AS chat_id, list_name
FROM sending
