-- uses: index_presence
SELECT file_id, symbol, index_name, fetched_at, previous_file_id,
       if(present, 'joined', 'left') AS change
FROM index_presence
WHERE present <> was_present AND snapshot_no > 1
