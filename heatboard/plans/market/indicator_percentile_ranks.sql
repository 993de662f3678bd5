SELECT universe_id, code, trade_date,
    CASE WHEN rsi IS NOT NULL THEN percent_rank() OVER (
        PARTITION BY trade_date, rsi IS NULL ORDER BY rsi) END AS rsi_rank,
    CASE WHEN dev_25 IS NOT NULL THEN percent_rank() OVER (
        PARTITION BY trade_date, dev_25 IS NULL ORDER BY dev_25) END AS dev_25_rank,
    CASE WHEN volume_ratio IS NOT NULL THEN percent_rank() OVER (
        PARTITION BY trade_date, volume_ratio IS NULL ORDER BY volume_ratio)
        END AS volume_ratio_rank
FROM (${current_records})
