WITH versions AS (${dated_records})
SELECT universe_id, month_end, code, record_id, trade_date, close_price, rsi, pct_b, status
FROM (SELECT DISTINCT universe_id, last_day(trade_date) AS month_end FROM versions)
JOIN versions USING (universe_id)
WHERE trade_date <= month_end AND (updated_at IS NULL OR updated_at::DATE <= month_end)
QUALIFY row_number() OVER (
    PARTITION BY universe_id, month_end, code
    ORDER BY trade_date DESC, updated_at DESC NULLS FIRST, record_id DESC) = 1
