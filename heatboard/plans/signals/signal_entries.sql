SELECT universe_id, code, trade_date, status, previous_status,
    CASE WHEN status = 'overheated' THEN
             CASE WHEN rsi >= 70 AND pct_b > 1 THEN 'both' WHEN rsi >= 70 THEN 'rsi' ELSE 'band' END
         WHEN rsi <= 30 AND pct_b < 0 THEN 'both' WHEN rsi <= 30 THEN 'rsi' ELSE 'band'
         END AS cause,
    coalesce(volume_ratio >= 1.5, false) AS volume_confirmed,
    (trade_date - lag(trade_date) OVER (
        PARTITION BY universe_id, code, status ORDER BY trade_date))::INT AS days_since_last
FROM (
    SELECT *,
        lag(status) OVER (PARTITION BY universe_id, code ORDER BY trade_date) AS previous_status
    FROM (${current_records}))
WHERE status <> 'normal' AND status IS DISTINCT FROM previous_status
