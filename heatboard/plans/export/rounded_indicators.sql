-- The indicators of an enclosing table `series`, rounded as in a record.
SELECT * REPLACE (
    round_even(close_price * 10, 0) / 10 AS close_price,
    round_even(change_pct * 100, 0) / 100 AS change_pct,
    round_even(dev_5 * 100, 0) / 100 AS dev_5,
    round_even(dev_25 * 100, 0) / 100 AS dev_25,
    round_even(dev_75 * 100, 0) / 100 AS dev_75,
    round_even(rsi * 10, 0) / 10 AS rsi,
    round_even(pct_b * 100, 0) / 100 AS pct_b,
    round_even(volume_ratio * 100, 0) / 100 AS volume_ratio)
FROM (${series_indicators})
