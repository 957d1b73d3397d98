WITH RECURSIVE steps AS (FROM symbol_aliases WHERE symbol <> resolved),
walks AS (
    SELECT symbol, [symbol] AS visited FROM symbol_aliases
    UNION ALL
    SELECT w.symbol, list_append(visited, resolved)
    FROM walks w JOIN steps s ON s.symbol = visited[-1]
    WHERE NOT list_contains(visited, resolved)
),
longest AS (
    SELECT symbol, visited, visited[-1] IN (SELECT symbol FROM steps) AS loops
    FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY symbol)
)
SELECT symbol, if(loops, NULL, visited[-1]) AS final_symbol,
       if(loops, NULL, len(visited) - 1)::INT AS hops,
       CASE WHEN loops THEN 'cycle'
            WHEN list_has_any(visited, (SELECT list(symbol) FROM excluded_symbols)) THEN 'excluded'
            ELSE 'ok'
       END AS status
FROM longest
