WITH grid AS (
    SELECT *, unnest([80, 90, 100, 110, 120]) AS band_pct
    FROM (SELECT unnest([60, 65, 70, 75, 80]) AS rsi_limit)
), cases AS (SELECT * FROM (${forward_returns}) WHERE horizon = 5)
SELECT rsi_limit, band_pct, count(forward_return) AS n_fired,
    count(*) FILTER (forward_return < 0) AS n_fell, avg(forward_return) AS mean_return
FROM grid LEFT JOIN cases ON rsi >= rsi_limit OR pct_b > band_pct / 100
GROUP BY rsi_limit, band_pct
