-- The latest version of each universe, code and day.
SELECT * FROM (${dated_records})
QUALIFY row_number() OVER (
    PARTITION BY universe_id, code, trade_date
    ORDER BY updated_at DESC NULLS FIRST, record_id DESC) = 1
