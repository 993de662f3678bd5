WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY code ORDER BY trade_date)
            - row_number() OVER (PARTITION BY code, close_price ORDER BY trade_date) AS run,
        max(trade_date) OVER (PARTITION BY code) AS last_date
    FROM (${current_bars})
)
SELECT code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_bars,
    close_price, count(*) FILTER (volume = 0) AS n_idle, max(trade_date) = max(last_date) AS is_open
FROM placed WHERE close_price IS NOT NULL
GROUP BY code, close_price, run HAVING count(*) >= 15
