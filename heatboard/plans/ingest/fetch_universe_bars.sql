WITH answers AS (${latest_answers})
SELECT code, bar_no::INT AS bar_no, ticker, bar.trade_date,
    CASE WHEN isfinite(bar.open_price) THEN bar.open_price END AS open_price,
    CASE WHEN isfinite(bar.high_price) THEN bar.high_price END AS high_price,
    CASE WHEN isfinite(bar.low_price) THEN bar.low_price END AS low_price,
    CASE WHEN isfinite(bar.close_price) THEN bar.close_price END AS close_price,
    bar.volume, error_text
FROM (
    SELECT code, ticker, error_text, generate_subscripts(bars, 1) AS bar_no, unnest(bars) AS bar
    FROM answers WHERE error_text IS NULL
    UNION ALL
    SELECT code, ticker, error_text, 0, NULL FROM answers WHERE error_text IS NOT NULL)
