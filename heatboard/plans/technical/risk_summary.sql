WITH falls AS (
    SELECT *, (close_price / lag(close_price) OVER w - 1) * 100 AS change,
        max(close_price) OVER w AS peak, (1 - close_price / peak) * 100 AS drawdown
    FROM (${priced_bars}) WINDOW w AS (PARTITION BY code ORDER BY trade_date)
), troughs AS (
    SELECT code, trade_date AS trough, peak AS lost_peak FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY drawdown DESC, trade_date) = 1
)
SELECT code, count(*) AS n_bars, stddev_samp(change) * sqrt(250) AS volatility_pct,
    max(drawdown) AS max_drawdown_pct,
    max(trade_date) FILTER (trade_date < trough AND close_price = lost_peak) AS peak_date,
    any_value(trough) AS trough_date,
    min(trade_date) FILTER (trade_date > trough AND close_price >= lost_peak) AS recovery_date
FROM falls LEFT JOIN troughs USING (code) GROUP BY code
