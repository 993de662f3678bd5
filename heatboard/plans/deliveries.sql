-- Each delivery of a bar once, with a null for a close that is not finite.
SELECT * REPLACE (CASE WHEN isfinite(close_price) THEN close_price END AS close_price)
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY bar_id) = 1
