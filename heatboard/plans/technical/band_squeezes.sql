WITH widths AS (
    SELECT code, trade_date, close_price,
        CASE WHEN count(*) OVER w < 20 THEN NULL
             WHEN min(close_price) OVER w = max(close_price) OVER w THEN 0
             ELSE 4 * stddev_samp(close_price) OVER w / avg(close_price) OVER w END AS band_width
    FROM (${priced_bars})
    WINDOW w AS (PARTITION BY code ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT *, min(band_width) OVER earlier AS prior_min,
    lead(close_price, 20) OVER (PARTITION BY code ORDER BY trade_date) AS later_close
FROM widths
WINDOW earlier AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 75 PRECEDING AND 1 PRECEDING)
QUALIFY count(band_width) OVER earlier = 75 AND band_width < 0.999999 * prior_min
