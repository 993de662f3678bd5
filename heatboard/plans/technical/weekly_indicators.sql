WITH weeks AS (
    SELECT code, date_trunc('week', trade_date)::DATE AS week_start,
        arg_min(close_price, trade_date) AS first_close, max(close_price) AS high_close,
        min(close_price) AS low_close, arg_max(close_price, trade_date) AS last_close,
        sum(volume)::BIGINT AS volume, count(*)::INT AS n_bars
    FROM (${priced_bars}) GROUP BY ALL
), series AS (SELECT *, last_close AS close_price, week_start AS step FROM weeks)
SELECT code, week_start, first_close, high_close, low_close, last_close, volume, n_bars,
    change_pct, rsi
FROM (${series_indicators})
