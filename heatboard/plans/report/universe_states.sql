-- Every universe with the state and newest date of its rows in an enclosing table `records`.
SELECT universe_id, page_id,
    CASE WHEN count(code) = 0 THEN 'no_data'
         WHEN count(DISTINCT (sector_name, trade_date)) < count(*) THEN 'name_clash'
         ELSE 'ok' END AS state,
    max(trade_date) AS newest_date
FROM universes LEFT JOIN records USING (universe_id)
GROUP BY universe_id, page_id
