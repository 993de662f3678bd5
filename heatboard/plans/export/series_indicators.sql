-- All indicators of an enclosing table `series`, whose bars are in order of `step` within a code.
WITH deltas AS (
    SELECT *, lag(close_price) OVER w AS previous, close_price - previous AS price_delta
    FROM series WINDOW w AS (PARTITION BY code ORDER BY step)
), means AS (
    SELECT *,
        CASE WHEN count(close_price) OVER w5 = 5 THEN sum(close_price) OVER w5 / 5 END AS ma_5,
        CASE WHEN count(close_price) OVER w25 = 25 THEN sum(close_price) OVER w25 / 25 END AS ma_25,
        CASE WHEN count(close_price) OVER w75 = 75 THEN sum(close_price) OVER w75 / 75 END AS ma_75,
        CASE WHEN count(*) OVER w14 = 14
             THEN sum(greatest(price_delta, 0)) OVER w14 / 14 END AS avg_gain,
        CASE WHEN count(*) OVER w14 = 14
             THEN sum(greatest(-price_delta, 0)) OVER w14 / 14 END AS avg_loss,
        CASE WHEN count(close_price) OVER w20 = 20
             THEN sum(close_price) OVER w20 / 20 END AS bb_mid,
        CASE WHEN count(close_price) OVER w20 < 20 THEN NULL
             WHEN min(close_price) OVER w20 = max(close_price) OVER w20 THEN 0
             ELSE stddev_samp(close_price) OVER w20 END AS bb_std,
        CASE WHEN count(volume) OVER w5 = 5 THEN sum(volume) OVER w5 / 5 END AS volume_ma_5
    FROM deltas
    WINDOW w5 AS (PARTITION BY code ORDER BY step ROWS 4 PRECEDING),
        w14 AS (PARTITION BY code ORDER BY step ROWS 13 PRECEDING),
        w20 AS (PARTITION BY code ORDER BY step ROWS 19 PRECEDING),
        w25 AS (PARTITION BY code ORDER BY step ROWS 24 PRECEDING),
        w75 AS (PARTITION BY code ORDER BY step ROWS 74 PRECEDING)
)
SELECT *,
    (close_price / nullif(previous, 0) - 1) * 100 AS change_pct,
    (close_price - ma_5) / nullif(ma_5, 0) * 100 AS dev_5,
    (close_price - ma_25) / nullif(ma_25, 0) * 100 AS dev_25,
    (close_price - ma_75) / nullif(ma_75, 0) * 100 AS dev_75,
    CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
         WHEN avg_gain > 0 THEN 100 END AS rsi,
    bb_mid + 2 * bb_std AS bb_upper,
    bb_mid - 2 * bb_std AS bb_lower,
    CASE WHEN bb_upper = bb_lower THEN 0
         ELSE (close_price - bb_lower) / (bb_upper - bb_lower) END AS pct_b,
    CASE WHEN volume_ma_5 = 0 THEN 0 ELSE volume / volume_ma_5 END AS volume_ratio,
    change_pct + dev_5 + dev_25 + dev_75 + rsi + pct_b + volume_ratio IS NOT NULL AS is_complete
FROM means
