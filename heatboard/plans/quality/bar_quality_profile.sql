WITH days AS (
    SELECT code, trade_date, count(*) AS copies, count(DISTINCT bar_id) AS versions,
        min(fetched_at)::DATE AS first_seen
    FROM daily_bars GROUP BY ALL
)
SELECT code, code IN (SELECT code FROM instruments) AS is_listed,
    sum(copies)::BIGINT AS n_rows, sum(versions)::BIGINT AS n_deliveries, count(*) AS n_dates,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) FILTER (versions > 1) AS n_revised,
    count(*) FILTER (first_seen > trade_date) AS n_late,
    count(*) FILTER (close_price IS NULL) AS n_missing_close,
    count(*) FILTER (close_price <= 0) AS n_nonpositive_close,
    count(*) FILTER (volume IS NULL) AS n_missing_volume,
    count(*) FILTER (volume = 0) AS n_zero_volume
FROM days JOIN (${current_bars}) USING (code, trade_date)
GROUP BY code
