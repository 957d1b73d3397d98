-- uses: valid_trades, bars_clean
WITH sums AS (
    SELECT ticker, bar_date, if(count(*) OVER w = 19, sum(volume) OVER w, NULL) AS prior_volume
    FROM bars_clean
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 18 PRECEDING)
),
running AS (
    SELECT *, sum(qty) OVER (
        PARTITION BY ticker, trade_date ORDER BY traded_at, trade_id, price, qty
    )::BIGINT AS running_volume
    FROM valid_trades
    WHERE timely
)
SELECT t.ticker, trade_date, trade_id, traded_at, running_volume, prior_volume
FROM running t ASOF JOIN sums b ON b.ticker = t.ticker AND b.bar_date < t.trade_date
WHERE running_volume > 1000000 AND 37 * running_volume > 3 * prior_volume
QUALIFY running_volume = min(running_volume) OVER (PARTITION BY t.ticker, trade_date)
