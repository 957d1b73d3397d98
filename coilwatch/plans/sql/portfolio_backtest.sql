-- uses: bars_clean, trailing_stop_exits
WITH gains AS (
    SELECT ticker, bar_date, lag(close_px) OVER (PARTITION BY ticker ORDER BY bar_date) AS prior,
           if(close_px > 0 AND prior > 0, greatest(-20, least(20, (close_px / prior - 1) * 100)), 0)
               AS gain
    FROM bars_clean
),
held AS (
    FROM gains g SEMI JOIN trailing_stop_exits e
      ON e.ticker = g.ticker AND g.bar_date > e.bar_date AND g.bar_date <= e.exit_date
),
days AS (
    SELECT bar_date, count(gain) AS positions, coalesce(avg(gain), 0) AS return_pct
    FROM (SELECT DISTINCT bar_date FROM bars_clean) LEFT JOIN held USING (bar_date)
    WHERE bar_date >= (SELECT min(bar_date) FROM trailing_stop_exits)
    GROUP BY bar_date
),
grown AS (
    SELECT d.*, 100 * product(1 + return_pct / 100) OVER (ORDER BY d.bar_date) AS equity, close_px
    FROM days d ASOF LEFT JOIN (FROM bars_clean WHERE ticker = '^NSEI' AND close_px > 0) m
      ON m.bar_date <= d.bar_date
)
SELECT * EXCLUDE (close_px), (equity / max(equity) OVER w - 1) * 100 AS drawdown_pct,
       100 * close_px / first_value(close_px) OVER w AS benchmark_equity
FROM grown
WINDOW w AS (ORDER BY bar_date)
