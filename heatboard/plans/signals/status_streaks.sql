WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY universe_id, code ORDER BY trade_date)
            - row_number() OVER (PARTITION BY universe_id, code, status ORDER BY trade_date) AS run,
        max(trade_date) OVER (PARTITION BY universe_id, code) AS last_date,
        CASE WHEN close_price > 0 THEN close_price END AS price
    FROM (${current_records})
)
SELECT universe_id, code, min(trade_date) AS start_date, max(trade_date) AS end_date, status,
    count(*) AS n_records, min(rsi) AS min_rsi, max(rsi) AS max_rsi,
    (last(price ORDER BY trade_date) / first(price ORDER BY trade_date) - 1) * 100 AS move_pct,
    max(trade_date) = max(last_date) AS is_open
FROM placed GROUP BY universe_id, code, status, run
