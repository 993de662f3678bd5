SELECT code, sector_name, universe_id, code || '.T' AS ticker, max(trade_date) AS last_bar_date
FROM instruments LEFT JOIN daily_bars USING (code)
GROUP BY ALL
HAVING count(*) FILTER (
    trade_date > (SELECT max(trade_date) FROM daily_bars) - INTERVAL 24 MONTH) = 0
