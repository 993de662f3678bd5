SELECT universe_id, code, trade_date,
    a.record_id AS first_record_id, a.status AS first_status,
    a.rsi AS first_rsi, a.pct_b AS first_pct_b,
    z.record_id AS final_record_id, z.status AS final_status,
    z.rsi AS final_rsi, z.pct_b AS final_pct_b
FROM (
    SELECT * FROM (${dated_records})
    QUALIFY record_id = min(record_id) OVER (PARTITION BY universe_id, code, trade_date)) a
JOIN (${current_records}) z USING (universe_id, code, trade_date)
WHERE a.status <> z.status
