WITH charted AS (
    SELECT * FROM (${current_records})
    WHERE universe_id NOT IN (SELECT universe_id FROM (${name_clashes}))
)
SELECT universe_id, trade_date,
    list(sector_name ORDER BY sector_name) AS sector_names,
    list(close_price ORDER BY sector_name) AS closes
FROM (SELECT DISTINCT universe_id, sector_name FROM charted)
JOIN (SELECT DISTINCT universe_id, trade_date FROM charted) USING (universe_id)
LEFT JOIN charted USING (universe_id, sector_name, trade_date)
GROUP BY universe_id, trade_date
