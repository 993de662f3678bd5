SELECT universe_id, code, trade_date, record_id, sector_name, close_price,
    change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio, updated_at, n_versions
FROM (${current_records})
JOIN (
    SELECT universe_id, code, trade_date, count(DISTINCT record_id) AS n_versions
    FROM archived_records GROUP BY ALL
) USING (universe_id, code, trade_date)
