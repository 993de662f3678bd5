WITH stored AS (${current_bars}),
updates AS (
    SELECT * REPLACE (CASE WHEN isfinite(close_price) THEN close_price END AS close_price)
    FROM bar_updates
    QUALIFY row_number() OVER (
        PARTITION BY code, trade_date ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT code, trade_date, close_price, volume, fetched_at, 'kept' AS outcome
FROM stored ANTI JOIN updates USING (code, trade_date)
UNION ALL
SELECT code, trade_date, u.close_price, u.volume, u.fetched_at,
    CASE WHEN s.bar_id IS NULL THEN 'inserted'
         WHEN u.close_price IS NOT DISTINCT FROM s.close_price
              AND u.volume IS NOT DISTINCT FROM s.volume THEN 'confirmed'
         ELSE 'corrected' END
FROM updates u LEFT JOIN stored s USING (code, trade_date)
