WITH ratios AS (
    SELECT universe_id, trade_date,
        close_price / lag(close_price) OVER (PARTITION BY code ORDER BY trade_date) AS ratio
    FROM (${priced_bars}) JOIN instruments USING (code)
), days AS (
    SELECT universe_id, trade_date, count(ratio) AS n_ratios, coalesce(geomean(ratio), 1) AS growth
    FROM ratios GROUP BY universe_id, trade_date
)
SELECT *, 100 * product(growth) OVER (PARTITION BY universe_id ORDER BY trade_date) AS index_level
FROM days
