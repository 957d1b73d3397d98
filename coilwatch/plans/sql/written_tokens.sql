-- The words of all symbol lists outside comment lines, numbered within each list.
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY line_id, word_no) AS token_no,
       upper(replace(word, 'ß', 'SS')) AS token
FROM symbol_lines,
     unnest(regexp_extract_all(line_text, '[^,\pZ\t-\r\x85]+')) WITH ORDINALITY AS w(word, word_no)
WHERE NOT regexp_matches(line_text, '^[\pZ\t-\r\x85]*#')
