WITH bars AS (${priced_bars}),
returns AS (
    SELECT own.code, trade_date,
        100 * (own.close_price / market.close_price)
            / first_value(own.close_price / market.close_price) OVER w AS relative_strength,
        own.close_price / lag(own.close_price) OVER w - 1 AS x,
        market.close_price / lag(market.close_price) OVER w - 1 AS m
    FROM bars own JOIN bars market USING (trade_date)
    WHERE market.code = '0000001' AND own.code <> '0000001'
    WINDOW w AS (PARTITION BY own.code ORDER BY trade_date)
)
SELECT code, trade_date, relative_strength,
    CASE WHEN count(m) OVER f < 75 OR min(m) OVER f = max(m) OVER f THEN NULL
         WHEN min(x) OVER f = max(x) OVER f THEN 0
         ELSE covar_samp(x, m) OVER f / var_samp(m) OVER f END AS beta,
    CASE WHEN count(m) OVER f = 75 AND min(m) OVER f < max(m) OVER f
              AND min(x) OVER f < max(x) OVER f THEN corr(x, m) OVER f END AS correlation
FROM returns WINDOW f AS (PARTITION BY code ORDER BY trade_date ROWS 74 PRECEDING)
