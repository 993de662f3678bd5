SELECT universe_id, fetched_at::DATE AS fetch_date,
    count(*) AS n_deliveries, count(DISTINCT code) AS n_codes,
    count(*) FILTER (fetched_at::DATE > trade_date) AS n_late,
    max(fetched_at::DATE - trade_date)::INT AS max_delay_days,
    count(*) FILTER (close_price IS NULL OR volume IS NULL) AS n_incomplete
FROM (${deliveries}) LEFT JOIN instruments USING (code)
GROUP BY ALL
