WITH moves AS (
    SELECT universe_id, status AS to_status,
        lag(status) OVER (PARTITION BY universe_id, code ORDER BY trade_date) AS from_status,
        code
    FROM (${current_records})
), grid AS (
    SELECT *, unnest(['overheated', 'undervalued', 'normal']) AS to_status
    FROM (
        SELECT DISTINCT universe_id, unnest(['overheated', 'undervalued', 'normal']) AS from_status
        FROM moves)
)
SELECT universe_id, from_status, to_status, count(code) AS n_transitions,
    count(code) / nullif(sum(count(code)) OVER (PARTITION BY universe_id, from_status), 0)
        AS probability
FROM grid LEFT JOIN moves USING (universe_id, from_status, to_status)
GROUP BY universe_id, from_status, to_status
