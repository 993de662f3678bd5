SELECT code, trade_date, bar_id, close_price, volume, fetched_at, n_versions
FROM (${current_bars})
JOIN (SELECT code, trade_date, count(DISTINCT bar_id) AS n_versions FROM daily_bars GROUP BY ALL)
    USING (code, trade_date)
