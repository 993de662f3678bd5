WITH advancing AS (
    SELECT * FROM (${dated_records})
    QUALIFY coalesce(trade_date > max(trade_date) OVER (
        PARTITION BY universe_id, code ORDER BY record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT record_id, universe_id, code, trade_date,
    lag(status, 1, 'normal') OVER (PARTITION BY universe_id, code ORDER BY record_id)
        AS previous_status,
    status, rsi, pct_b
FROM advancing QUALIFY status <> previous_status
