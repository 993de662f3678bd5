-- The report document of every universe, from an enclosing table `records`.
WITH cards AS (
    SELECT universe_id, code, sector_name, change_pct, rsi, pct_b,
        CASE WHEN rsi >= 70 OR pct_b > 1 THEN 'overheated'
             WHEN rsi <= 30 OR pct_b < 0 THEN 'undervalued' ELSE 'normal' END AS status,
        CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down'
             ELSE 'flat' END AS direction
    FROM records QUALIFY trade_date = max(trade_date) OVER (PARTITION BY universe_id, code)
), panels AS (
    SELECT universe_id,
        list(struct_pack(code, sector_name, change_pct, rsi, pct_b, status, direction)
             ORDER BY code) AS panel
    FROM cards GROUP BY universe_id
), tops AS (
    SELECT universe_id,
        list(struct_pack(code, sector_name, index_value, rsi) ORDER BY rank_no) AS top
    FROM (${ranking_of_records}) GROUP BY universe_id
), lines AS (
    SELECT universe_id, sector_name, list(filled_value ORDER BY trade_date) AS index_values,
        list(strftime(trade_date, '%Y/%m/%d') ORDER BY trade_date) AS dates
    FROM (${index_of_records}) GROUP BY universe_id, sector_name
), charts AS (
    SELECT universe_id, any_value(dates) AS labels,
        list(struct_pack(sector_name, index_values) ORDER BY sector_name) AS series
    FROM lines GROUP BY universe_id
)
SELECT universe_id, state,
    CASE WHEN state = 'ok' THEN newest_date END AS report_date,
    CASE WHEN state = 'ok' THEN panel ELSE [] END AS panel,
    coalesce(top, []) AS top, coalesce(labels, []) AS labels, coalesce(series, []) AS series
FROM (${universe_states})
LEFT JOIN panels USING (universe_id)
LEFT JOIN tops USING (universe_id)
LEFT JOIN charts USING (universe_id)
