SELECT ['name_month', 'name', 'month', 'all'][grouping(sector_name, month_start) + 1] AS grain,
    sector_name, month_start, count(*) AS n_records, count(DISTINCT code) AS n_codes,
    count(*) FILTER (status = 'overheated') AS n_overheated,
    count(*) FILTER (status = 'undervalued') AS n_undervalued, avg(rsi) AS mean_rsi
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM (${current_records}))
GROUP BY CUBE (sector_name, month_start) HAVING count(*) > 0
