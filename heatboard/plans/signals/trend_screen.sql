WITH trends AS (
    SELECT *,
        CASE WHEN dev_5 IS NULL OR dev_25 IS NULL OR dev_75 IS NULL THEN 'unknown'
             WHEN dev_5 > 0 AND dev_25 > 0 AND dev_75 > 0 THEN 'up'
             WHEN dev_5 < 0 AND dev_25 < 0 AND dev_75 < 0 THEN 'down' ELSE 'mixed' END AS trend
    FROM (${current_records})
), last_run AS (
    SELECT * FROM trends
    QUALIFY row_number() OVER (PARTITION BY universe_id, code ORDER BY trade_date DESC)
        = row_number() OVER (PARTITION BY universe_id, code, trend ORDER BY trade_date DESC)
)
SELECT universe_id, code, trade_date, dev_5, dev_25, dev_75, trend,
    min(trade_date) OVER w AS since_date, count(*) OVER w AS n_records
FROM last_run WINDOW w AS (PARTITION BY universe_id, code)
QUALIFY trade_date = max(trade_date) OVER w
