SELECT universe_id, trade_date, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (
        PARTITION BY universe_id, trade_date, change_pct > 0
        ORDER BY abs(change_pct) DESC, code)::INT AS rank_no,
    code, sector_name, change_pct, volume_ratio
FROM (${current_records}) WHERE change_pct <> 0 QUALIFY rank_no <= 3
