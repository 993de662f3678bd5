SELECT universe_id, trade_date, n_overheated, n_undervalued,
    n_codes - n_overheated - n_undervalued AS n_normal
FROM (${market_breadth})
