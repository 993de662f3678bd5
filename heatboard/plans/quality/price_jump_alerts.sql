SELECT code, trade_date, close_price, previous_close, close_price / previous_close AS ratio,
    CASE WHEN earlier IS NOT NULL
              AND greatest(earlier, close_price) < 1.5 * least(earlier, close_price) THEN 'return'
         WHEN later IS NULL THEN 'unconfirmed'
         WHEN greatest(later, previous_close) < 1.5 * least(later, previous_close) THEN 'spike'
         ELSE 'shift' END AS kind
FROM (
    SELECT *, lag(close_price, 2) OVER w AS earlier, lag(close_price) OVER w AS previous_close,
        lead(close_price) OVER w AS later
    FROM (${priced_bars}) WINDOW w AS (PARTITION BY code ORDER BY trade_date))
WHERE greatest(close_price, previous_close) >= 1.5 * least(close_price, previous_close)
