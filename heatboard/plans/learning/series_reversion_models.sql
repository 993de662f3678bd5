WITH pairs AS (
    SELECT *, lag(dev_25) OVER (PARTITION BY universe_id, code ORDER BY trade_date) AS earlier
    FROM (${current_records})
)
SELECT universe_id, code, regr_count(dev_25, earlier)::BIGINT AS n_pairs,
    regr_slope(dev_25, earlier) AS slope, regr_intercept(dev_25, earlier) AS intercept,
    CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life,
    intercept + slope * last(dev_25 ORDER BY trade_date) AS forecast
FROM pairs GROUP BY universe_id, code
HAVING n_pairs >= 25 AND count(DISTINCT earlier) FILTER (dev_25 IS NOT NULL) > 1
