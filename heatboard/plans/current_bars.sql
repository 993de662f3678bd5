-- The latest delivery of each code and day.
SELECT * FROM (${deliveries})
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
