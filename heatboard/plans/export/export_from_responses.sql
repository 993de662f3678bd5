WITH series AS (
    SELECT fetched.*, sector_name, requested_at, bar_no AS step
    FROM (${fetch_universe_bars}) fetched JOIN (${latest_answers}) USING (code)
    WHERE bar_no > 0
)
SELECT code, bar_no, sector_name, trade_date, close_price,
    change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio,
    date_trunc('minute', requested_at) AS updated_at
FROM (${rounded_indicators})
WHERE is_complete AND trade_date IS NOT NULL AND open_price + high_price + low_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY bar_no DESC) <= 250
