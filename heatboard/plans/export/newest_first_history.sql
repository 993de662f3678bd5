SELECT universe_id, code, arg_max(sector_name, trade_date) AS sector_name,
    count(*)::INT AS n_records,
    list(trade_date ORDER BY trade_date DESC) AS trade_dates,
    list(close_price ORDER BY trade_date DESC) AS closes,
    list(rsi ORDER BY trade_date DESC) AS rsi_values
FROM (
    SELECT * FROM (${current_records})
    WHERE close_price + change_pct + dev_5 + dev_25 + dev_75 + rsi + pct_b + volume_ratio
        IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY universe_id, code ORDER BY trade_date DESC) <= 250)
GROUP BY universe_id, code
