SELECT *,
    sum(n_up - n_down) OVER (PARTITION BY universe_id ORDER BY trade_date)::BIGINT
        AS advance_decline
FROM (
    SELECT universe_id, trade_date, count(*) AS n_codes,
        count(*) FILTER (status = 'overheated') AS n_overheated,
        count(*) FILTER (status = 'undervalued') AS n_undervalued,
        count(*) FILTER (change_pct > 0) AS n_up, count(*) FILTER (change_pct < 0) AS n_down,
        count(*) FILTER (dev_75 > 0) AS n_above_75, avg(rsi) AS mean_rsi
    FROM (${current_records}) GROUP BY universe_id, trade_date)
