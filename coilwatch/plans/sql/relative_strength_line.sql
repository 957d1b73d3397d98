-- uses: bars_clean
WITH positive AS (FROM bars_clean WHERE close_px > 0),
lifetimes AS (
    SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM positive
    WHERE ticker <> '^NSEI'
    GROUP BY ticker
),
days AS (
    SELECT l.ticker, m.bar_date, m.close_px AS market_close
    FROM lifetimes l JOIN positive m
      ON m.ticker = '^NSEI' AND m.bar_date BETWEEN first_date AND last_date
),
line AS (
    SELECT d.ticker, d.bar_date, p.close_px, p.bar_date < d.bar_date AS carried,
           100 * p.close_px / market_close AS strength
    FROM days d ASOF JOIN positive p ON p.ticker = d.ticker AND p.bar_date <= d.bar_date
)
SELECT *, CASE WHEN count(*) OVER w = 50 THEN max(strength) OVER w END AS strength_high_50
FROM line
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
