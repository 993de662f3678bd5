-- The unstamped export of an enclosing table `bars` with one row per code and day.
WITH series AS (
    SELECT code, sector_name, trade_date, close_price, volume, trade_date AS step
    FROM bars JOIN instruments USING (code)
    WHERE trade_date > (SELECT max(trade_date) FROM bars) - INTERVAL 24 MONTH
)
SELECT code, sector_name, trade_date, close_price,
    change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio
FROM (${rounded_indicators})
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) <= 250
