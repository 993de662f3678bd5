WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date) AS step
    FROM (${current_bars})
    WHERE trade_date > (SELECT max(trade_date) FROM daily_bars) - INTERVAL 24 MONTH
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY code, is_complete ORDER BY step DESC) AS age
    FROM (${series_indicators})
)
SELECT code, universe_id,
    count(step) AS n_bars,
    count(*) FILTER (step <= 74) AS n_warmup,
    count(*) FILTER (step > 74 AND NOT is_complete) AS n_incomplete,
    count(*) FILTER (is_complete AND age > 250) AS n_trimmed,
    count(*) FILTER (is_complete AND age <= 250) AS n_exported,
    max(trade_date) AS last_bar_date,
    max(trade_date) FILTER (is_complete) AS last_record_date,
    coalesce(last_record_date = (SELECT max(trade_date) FROM daily_bars), false) AS is_current
FROM instruments LEFT JOIN placed USING (code)
GROUP BY code, universe_id
