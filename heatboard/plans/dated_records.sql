-- Each version of a dated record once, with nulls for numbers that are not finite, and its status.
SELECT *,
    CASE WHEN rsi >= 70 OR pct_b > 1 THEN 'overheated'
         WHEN rsi <= 30 OR pct_b < 0 THEN 'undervalued' ELSE 'normal' END AS status
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        CASE WHEN isfinite(change_pct) THEN change_pct END AS change_pct,
        CASE WHEN isfinite(dev_5) THEN dev_5 END AS dev_5,
        CASE WHEN isfinite(dev_25) THEN dev_25 END AS dev_25,
        CASE WHEN isfinite(dev_75) THEN dev_75 END AS dev_75,
        CASE WHEN isfinite(rsi) THEN rsi END AS rsi,
        CASE WHEN isfinite(pct_b) THEN pct_b END AS pct_b,
        CASE WHEN isfinite(volume_ratio) THEN volume_ratio END AS volume_ratio)
    FROM archived_records
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
