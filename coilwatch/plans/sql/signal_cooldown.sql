-- uses: signal_history
WITH RECURSIVE numbered AS (
    SELECT ticker, bar_date, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS k
    FROM signal_history
),
walked AS (
    SELECT ticker, bar_date, k, bar_date AS alert_date, 1 AS alert_no FROM numbered WHERE k = 1
    UNION ALL
    SELECT s.ticker, s.bar_date, s.k, if(s.bar_date - alert_date > 30, s.bar_date, alert_date),
           alert_no + (s.bar_date - alert_date > 30)::INT
    FROM walked w JOIN numbered s ON s.ticker = w.ticker AND s.k = w.k + 1
)
SELECT ticker, bar_date, bar_date = alert_date AS alerted, alert_date, alert_no FROM walked
