-- uses: judged_history, indicator_table, atr_seeded_series
WITH readings AS (
    SELECT ticker, bar_date, (prior_atr_10 < prior_atr_50 * (1 - 1e-13)) IS TRUE AS latest_only,
           count(*) FILTER (prior_atr_10 < prior_atr_50 * (1 - 1e-13)) OVER (w ROWS 2 PRECEDING) = 3
               AS three_in_a_row,
           count(*) FILTER (seeded_atr_10 < seeded_atr_50 * (1 - 1e-13))
               OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 3 AS seeded_three_of_five
    FROM indicator_table JOIN atr_seeded_series USING (ticker, bar_date)
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, bar_date, contraction_ok AS three_of_five, latest_only, three_in_a_row,
       seeded_three_of_five
FROM judged_history JOIN readings USING (ticker, bar_date)
WHERE ready AND gates_passed - contraction_ok::INT = 5
