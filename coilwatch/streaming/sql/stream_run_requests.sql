-- uses: chat_commands
WITH RECURSIVE requests AS (
    SELECT update_id, chat_id, sent_at,
           row_number() OVER (PARTITION BY chat_id ORDER BY sent_at, update_id) AS k
    FROM chat_commands
    WHERE command = 'run'
),
walked AS (
    SELECT *, update_id AS served_by, sent_at AS scan_at FROM requests WHERE k = 1
    UNION ALL
    SELECT r.*, if(r.sent_at >= scan_at + INTERVAL 60 SECOND, r.update_id, served_by),
           if(r.sent_at >= scan_at + INTERVAL 60 SECOND, r.sent_at, scan_at)
    FROM walked w JOIN requests r ON r.chat_id = w.chat_id AND r.k = w.k + 1
)
SELECT update_id, chat_id, sent_at, served_by = update_id AS starts_scan, served_by FROM walked
