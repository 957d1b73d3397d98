-- uses: bars_clean, adjusted_bars
WITH surrounded AS (
    SELECT ticker, bar_date, lag(b.close_px) OVER w / b.close_px AS jump,
           lag(a.close_px) OVER w / a.close_px AS adjusted_jump,
           list(b.close_px) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
           list(b.close_px) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS later
    FROM bars_clean b JOIN adjusted_bars a USING (ticker, bar_date)
    WHERE b.close_px > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
),
ratios AS (
    SELECT unnest([n, 1 / n]) AS split_ratio FROM unnest([1.5, 2, 3, 4, 5, 10, 20]) usual(n)
)
SELECT ticker, bar_date, jump, split_ratio, abs(adjusted_jump - 1) <= 0.1 AS announced
FROM surrounded JOIN ratios ON abs(jump / split_ratio - 1) <= 0.1
WHERE list_max(earlier) <= list_min(earlier) * 1.25 AND len(earlier) = 3
  AND list_max(later) <= list_min(later) * 1.25 AND len(later) = 3
