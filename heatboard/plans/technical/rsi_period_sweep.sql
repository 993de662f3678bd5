WITH deltas AS (
    SELECT code, trade_date,
        close_price - lag(close_price) OVER (PARTITION BY code ORDER BY trade_date) AS delta
    FROM (${current_bars})
), means AS (
    SELECT code, trade_date, period, count(*) OVER w = period AS is_full,
        sum(greatest(delta, 0)) OVER w / period AS gain,
        sum(greatest(-delta, 0)) OVER w / period AS loss
    FROM (SELECT *, unnest([7, 9, 14, 21, 28]) AS period FROM deltas)
    WINDOW w AS (PARTITION BY code, period ORDER BY trade_date ROWS (period - 1) PRECEDING)
), rated AS (
    SELECT *,
        CASE WHEN is_full AND loss > 0 THEN round_even((100 - 100 / (1 + gain / loss)) * 10, 0) / 10
             WHEN is_full AND gain > 0 THEN 100 END AS rsi
    FROM means
)
SELECT code, period, count(rsi) AS n_valid,
    count(*) FILTER (rsi >= 70) AS n_high, count(*) FILTER (rsi <= 30) AS n_low,
    last(rsi ORDER BY trade_date) AS latest_rsi
FROM rated GROUP BY code, period
