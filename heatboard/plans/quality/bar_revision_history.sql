WITH marked AS (
    SELECT *,
        row_number() OVER w = 1 OR close_price IS DISTINCT FROM lag(close_price) OVER w
            OR volume IS DISTINCT FROM lag(volume) OVER w AS is_change
    FROM (${deliveries})
    WINDOW w AS (PARTITION BY code, trade_date ORDER BY fetched_at, bar_id)
), numbered AS (
    SELECT *,
        count(*) FILTER (is_change) OVER (
            PARTITION BY code, trade_date ORDER BY fetched_at, bar_id) AS version_no
    FROM marked
)
SELECT code, trade_date, version_no, close_price, volume, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY code, trade_date ORDER BY version_no) AS valid_to,
    count(*) AS n_deliveries
FROM numbered GROUP BY code, trade_date, version_no, close_price, volume
