WITH histories AS (
    SELECT code, trade_date,
        list(close_price) OVER (
            PARTITION BY code ORDER BY trade_date
            ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS earlier
    FROM (${current_bars})
), lined_up AS (
    SELECT bar_id, code, trade_date, close_price, list_append(earlier, close_price) AS closes
    FROM (${deliveries}) JOIN histories USING (code, trade_date)
), measured AS (
    SELECT *,
        list_sum([greatest(closes[i] - closes[i - 1], 0) FOR i IN range(7, 21)]) / 14 AS gain,
        list_sum([greatest(closes[i - 1] - closes[i], 0) FOR i IN range(7, 21)]) / 14 AS loss,
        list_sum(closes) / 20 - 2 * list_stddev_samp(closes) AS lower_band,
        list_sum(closes) / 20 + 2 * list_stddev_samp(closes) AS upper_band
    FROM lined_up WHERE list_count(closes) = 20
)
SELECT bar_id, code, trade_date, close_price,
    CASE WHEN loss > 0 THEN round_even((100 - 100 / (1 + gain / loss)) * 10, 0) / 10
         WHEN gain > 0 THEN 100 END AS rsi,
    CASE WHEN list_min(closes) = list_max(closes) THEN 0
         ELSE round_even((close_price - lower_band) / (upper_band - lower_band) * 100, 0) / 100
         END AS pct_b,
    CASE WHEN rsi >= 70 OR pct_b > 1 THEN 'overheated'
         WHEN rsi <= 30 OR pct_b < 0 THEN 'undervalued' ELSE 'normal' END AS status
FROM measured
