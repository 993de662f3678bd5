WITH RECURSIVE moves AS MATERIALIZED (
    SELECT code, trade_date, row_number() OVER w AS bar_no,
        greatest(close_price - lag(close_price) OVER w, 0) AS rise,
        greatest(lag(close_price) OVER w - close_price, 0) AS fall
    FROM (${priced_bars}) WINDOW w AS (PARTITION BY code ORDER BY trade_date)
), walk AS (
    SELECT code, count(*) AS bar_no, sum(rise) / 14 AS avg_gain, sum(fall) / 14 AS avg_loss
    FROM moves WHERE moves.bar_no <= 15 GROUP BY code HAVING count(*) = 15
    UNION ALL
    SELECT moves.code, moves.bar_no, (13 * avg_gain + rise) / 14, (13 * avg_loss + fall) / 14
    FROM walk JOIN moves ON moves.code = walk.code AND moves.bar_no = walk.bar_no + 1
)
SELECT code, trade_date, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM moves LEFT JOIN walk USING (code, bar_no)
