SELECT universe_id, code, record_id, sector_name, trade_date,
    close_price, change_pct, rsi, pct_b, status
FROM (${current_records})
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY universe_id, code)
