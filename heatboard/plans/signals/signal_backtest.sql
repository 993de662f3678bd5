WITH wishes AS (
    SELECT universe_id, code, trade_date, close_price,
        coalesce(last_value(nullif(status, 'normal') IGNORE NULLS) OVER (
            PARTITION BY universe_id, code ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'undervalued', false) AS invested
    FROM (${current_records}) WHERE close_price > 0
), steps AS (
    SELECT *, lag(invested, 1, false) OVER series AS was_invested,
        close_price / lag(close_price) OVER series AS move,
        close_price / first_value(close_price) OVER series AS held
    FROM wishes WINDOW series AS (PARTITION BY universe_id, code ORDER BY trade_date)
), accounts AS (
    SELECT *, product(CASE WHEN was_invested THEN move ELSE 1 END) OVER (
        PARTITION BY universe_id, code ORDER BY trade_date) AS worth
    FROM steps
), grid AS (
    SELECT * FROM (SELECT DISTINCT universe_id, code FROM wishes)
    JOIN (SELECT DISTINCT universe_id, trade_date AS day FROM wishes) USING (universe_id)
)
SELECT grid.universe_id, day AS trade_date,
    count(*) FILTER (a.trade_date = day AND invested AND NOT was_invested) AS n_buys,
    count(*) FILTER (a.trade_date = day AND was_invested AND NOT invested) AS n_sells,
    count(*) FILTER (invested) AS n_invested,
    avg(coalesce(worth, 1)) AS equity, avg(coalesce(held, 1)) AS hold_equity
FROM grid ASOF LEFT JOIN accounts a
    ON grid.universe_id = a.universe_id AND grid.code = a.code AND day >= a.trade_date
GROUP BY grid.universe_id, day
