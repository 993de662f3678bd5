WITH records AS (${current_records})
SELECT universe_id, page_id,
    CASE WHEN page_id IS NULL THEN 'no_page' WHEN state = 'ok' THEN 'publish'
         ELSE state END AS decision,
    newest_date AS report_date,
    (SELECT count(*) FROM instruments i WHERE i.universe_id = u.universe_id) AS n_listed,
    (SELECT count(*) FROM instruments i WHERE i.universe_id = u.universe_id AND NOT EXISTS (
        SELECT 1 FROM records r
        WHERE r.universe_id = i.universe_id AND r.code = i.code AND r.trade_date = u.newest_date
    )) AS n_behind
FROM (${universe_states}) u
