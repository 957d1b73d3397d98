-- uses: report_bodies, sending_chats
SELECT sending_chats.*, breakouts, body, 'Markdown' AS parse_mode, true AS disable_web_page_preview
FROM sending_chats JOIN report_bodies USING (list_name)
