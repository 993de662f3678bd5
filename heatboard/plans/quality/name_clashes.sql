SELECT universe_id, sector_name, list_sort(list(DISTINCT code)) AS codes,
    count(DISTINCT trade_date) AS n_dates,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (
    SELECT * FROM (${current_records})
    QUALIFY count(*) OVER (PARTITION BY universe_id, sector_name, trade_date) > 1)
GROUP BY universe_id, sector_name
