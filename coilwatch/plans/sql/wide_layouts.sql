-- The complete tickers of each wide file, with the places of their five values.
-- uses: wide_lines
SELECT run_id, download_id, ticker, [
           list_position(cells[2:], ticker || '|' || field) + 1
           FOR field IN ['Open', 'High', 'Low', 'Close', 'Volume']
       ] AS places
FROM (
    SELECT *, unnest(list_distinct([x[:-7] FOR x IN cells[2:] IF suffix(x, '|Close')])) AS ticker
    FROM wide_lines
    WHERE line_no = 1
)
WHERE list_count(places) = 5
