-- uses: signal_forward_returns
SELECT horizon, period, count(*) AS signals, count(return_pct) AS evaluated,
       count(*) FILTER (return_pct > 0) AS wins, count(*) FILTER (excess_pct > 0) AS beat_benchmark,
       avg(return_pct) AS mean_return, median(return_pct) AS median_return,
       min(return_pct) AS worst_return
FROM (
    SELECT *, unnest([strftime(bar_date, '%Y-%m'), strftime(bar_date, '%Y'), 'all']) AS period
    FROM signal_forward_returns
)
GROUP BY horizon, period
