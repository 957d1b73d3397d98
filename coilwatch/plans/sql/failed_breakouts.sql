-- uses: judged_history, numbered_bars
SELECT s.ticker, s.bar_date,
       CASE WHEN min(e.close_px) < s.resistance_50 THEN 'failed'
            WHEN count(e.n) = 10 THEN 'held'
            ELSE 'open'
       END AS outcome,
       min(e.bar_date) FILTER (e.close_px < s.resistance_50) AS failed_date,
       (min(e.n - s.n) FILTER (e.close_px < s.resistance_50))::INT AS bars_to_failure,
       (max(e.close_px) / s.close_px - 1) * 100 AS best_pct,
       (min(e.close_px) / s.close_px - 1) * 100 AS worst_pct
FROM (FROM judged_history WHERE passes) s
LEFT JOIN numbered_bars e ON e.ticker = s.ticker AND e.n BETWEEN s.n + 1 AND s.n + 10
GROUP BY s.ticker, s.bar_date, s.close_px, s.resistance_50
