WITH series AS (SELECT *, trade_date AS step FROM (${current_bars}))
SELECT code, trade_date, close_price, volume, ma_5, ma_25, ma_75, dev_5, dev_25, dev_75,
    price_delta, change_pct, avg_gain, avg_loss, rsi, bb_mid, bb_std, bb_upper, bb_lower, pct_b,
    volume_ma_5, volume_ratio
FROM (${series_indicators})
