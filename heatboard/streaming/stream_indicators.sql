WITH flagged AS (
    SELECT *,
        coalesce(trade_date <= max(trade_date) OVER (
            PARTITION BY code ORDER BY bar_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
    FROM (${deliveries})
), series AS (SELECT *, bar_id AS step FROM flagged WHERE NOT is_late)
SELECT bar_id, flagged.code, flagged.trade_date, flagged.close_price, flagged.volume,
    flagged.is_late, change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio
FROM flagged LEFT JOIN (${series_indicators}) USING (bar_id)
