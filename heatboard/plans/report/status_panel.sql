SELECT universe_id, code,
    row_number() OVER (PARTITION BY universe_id ORDER BY code)::INT AS panel_no,
    sector_name, trade_date, close_price, change_pct, rsi, pct_b, status,
    CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction,
    max(trade_date) OVER (PARTITION BY universe_id) AS report_date
FROM (
    SELECT * FROM (${current_records})
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY universe_id, code))
