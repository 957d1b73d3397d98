-- uses: valid_trades, bars_clean
WITH tops AS (
    SELECT ticker, bar_date, if(count(high_px) OVER w = 50, max(high_px) OVER w, NULL) AS resistance
    FROM bars_clean
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING)
)
SELECT t.ticker, trade_date, trade_id, traded_at, price, resistance,
       price <= resistance * 1.08 AS within_chase
FROM valid_trades t ASOF JOIN tops b ON b.ticker = t.ticker AND b.bar_date < t.trade_date
WHERE price > if(resistance > 0, resistance, NULL)
QUALIFY row_number() OVER (
    PARTITION BY t.ticker, trade_date ORDER BY traded_at, trade_id, price, qty
) = 1
