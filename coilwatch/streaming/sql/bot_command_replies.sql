-- uses: chat_commands, run_summary
SELECT update_id, chat_id, sent_at, command,
       CASE WHEN command <> 'run' THEN 'welcome'
            WHEN status <> 'ok' THEN status
            WHEN s.breakouts = 0 THEN 'no_breakouts'
            ELSE 'report'
       END AS reply,
       CASE WHEN status = 'ok' THEN s.breakouts END AS breakouts
FROM chat_commands LEFT JOIN run_summary s ON s.list_name = if(command = 'run', 'main', NULL)
WHERE command IN ('start', 'help', 'run')
