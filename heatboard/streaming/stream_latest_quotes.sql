SELECT code, trade_date, close_price, volume, fetched_at,
    lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close,
    (close_price / nullif(previous_close, 0) - 1) * 100 AS change_pct
FROM (${current_bars}) WINDOW w AS (PARTITION BY code ORDER BY trade_date)
QUALIFY lead(trade_date) OVER w IS NULL
