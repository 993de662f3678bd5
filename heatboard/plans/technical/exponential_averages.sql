WITH RECURSIVE bars AS MATERIALIZED (
    SELECT code, trade_date,
        row_number() OVER (PARTITION BY code ORDER BY trade_date) AS bar_no, close_price
    FROM (${priced_bars})
), walk AS (
    SELECT *, close_price AS ema_5, close_price AS ema_25, close_price AS ema_75
    FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bars.*, ema_5 + (bars.close_price - ema_5) * 2 / 6,
        ema_25 + (bars.close_price - ema_25) * 2 / 26, ema_75 + (bars.close_price - ema_75) * 2 / 76
    FROM walk JOIN bars ON bars.code = walk.code AND bars.bar_no = walk.bar_no + 1
)
SELECT * FROM walk
