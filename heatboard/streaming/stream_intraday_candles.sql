SELECT code, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start,
    first(close_price ORDER BY fetched_at, bar_id) AS first_price,
    max(close_price) AS high_price, min(close_price) AS low_price,
    last(close_price ORDER BY fetched_at, bar_id) AS last_price,
    last(volume ORDER BY fetched_at, bar_id) AS day_volume, count(*) AS n_polls
FROM (${deliveries})
WHERE close_price IS NOT NULL AND fetched_at::DATE = trade_date AND fetched_at::TIME < TIME '15:40'
GROUP BY ALL
