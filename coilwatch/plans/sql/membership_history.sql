-- uses: index_presence
SELECT index_name, symbol, spell_no::INT AS spell_no, min(fetched_at) AS valid_from,
       last(next_fetched_at ORDER BY snapshot_no) AS valid_to, count(*)::INT AS snapshots
FROM (
    SELECT *, count(*) FILTER (NOT was_present)
               OVER (PARTITION BY index_name, symbol ORDER BY snapshot_no) AS spell_no
    FROM index_presence
    WHERE present
)
GROUP BY index_name, symbol, spell_no
