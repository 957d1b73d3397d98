-- uses: judged_history
SELECT bar_date, gate_no,
       ['trend', 'contraction', 'strength', 'volume', 'breakout', 'chase'][gate_no] AS gate,
       count(*) AS judged, count(*) FILTER (flags[gate_no]) AS passing,
       count(*) FILTER (list_bool_and(flags[:gate_no])) AS surviving,
       count(*) FILTER (gates_passed = 5 AND NOT flags[gate_no]) AS sole_blocker
FROM (
    SELECT *, [trend_ok, contraction_ok, strength_ok, volume_ok, breakout_ok, chase_ok] AS flags,
           unnest([1, 2, 3, 4, 5, 6]) AS gate_no
    FROM judged_history
    WHERE ready
)
GROUP BY bar_date, gate_no
