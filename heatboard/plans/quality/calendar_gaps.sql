WITH held AS (
    SELECT DISTINCT code, universe_id, trade_date, true AS is_held
    FROM daily_bars JOIN instruments USING (code)
), grid AS (
    SELECT *, count(is_held) OVER (PARTITION BY code ORDER BY trade_date) AS held_so_far,
        max(trade_date) OVER (PARTITION BY universe_id) AS axis_end
    FROM (SELECT DISTINCT code, universe_id FROM held)
    JOIN (SELECT DISTINCT universe_id, trade_date FROM held) USING (universe_id)
    LEFT JOIN held USING (code, universe_id, trade_date)
)
SELECT code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, universe_id,
    count(*) AS n_dates, max(trade_date) = max(axis_end) AS is_open
FROM grid WHERE is_held IS NULL AND held_so_far > 0
GROUP BY code, universe_id, held_so_far
