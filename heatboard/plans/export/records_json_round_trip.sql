SELECT universe_id, code, trade_date,
    row_number() OVER (PARTITION BY universe_id ORDER BY trade_date DESC, code DESC) AS line_no,
    sector_name, close_price, change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio,
    date_trunc('minute', updated_at) AS updated_at
FROM (${current_records})
