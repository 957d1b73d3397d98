-- uses: threshold_signals
SELECT volume_multiple, chase_limit, volume_floor, min_streak, count(ticker) AS signals,
       count(DISTINCT ticker) AS tickers, count(won) AS evaluated, count(*) FILTER (won) AS wins
FROM threshold_signals
GROUP BY ALL
