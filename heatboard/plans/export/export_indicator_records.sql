WITH bars AS (${current_bars})
SELECT *, (SELECT max(trade_date) FROM daily_bars) + TIME '15:40' AS updated_at
FROM (${records_of_bars})
