WITH spans AS (
    SELECT *,
        trade_date <= (SELECT max(trade_date) FROM daily_bars) - to_months(months) AS is_old
    FROM (
        SELECT *, unnest([1, 3, 6, 12, 24]) AS months
        FROM (${priced_bars}) JOIN instruments USING (code))
), returns AS (
    SELECT code, months, universe_id,
        max(trade_date) FILTER (is_old) AS base_date, max(trade_date) AS last_date,
        (arg_max(close_price, trade_date) / arg_max(close_price, trade_date) FILTER (is_old) - 1)
            * 100 AS return_pct
    FROM spans GROUP BY ALL
)
SELECT *,
    CASE WHEN return_pct IS NOT NULL THEN rank() OVER (
        PARTITION BY universe_id, months ORDER BY return_pct DESC NULLS LAST) END::INT AS rank_no
FROM returns
