-- Every bar is weighed against all earlier ones, straight from the definition.
-- uses: numbered_bars
SELECT b.ticker, b.bar_date, b.true_range,
       CASE WHEN count(e.n) >= 10
            THEN sum(e.true_range * pow(0.9, b.n - e.n)) / sum(pow(0.9, b.n - e.n))
       END AS atr_10,
       CASE WHEN count(e.n) >= 50
            THEN sum(e.true_range * pow(0.98, b.n - e.n)) / sum(pow(0.98, b.n - e.n))
       END AS atr_50
FROM numbered_bars b
LEFT JOIN (FROM numbered_bars WHERE true_range IS NOT NULL) e ON e.ticker = b.ticker AND e.n <= b.n
GROUP BY b.ticker, b.bar_date, b.true_range
