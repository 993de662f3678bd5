SELECT universe_id, sector_name,
    (row_number() OVER (PARTITION BY universe_id ORDER BY sector_name) - 1)::INT AS series_no,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    list(filled_value ORDER BY trade_date) AS index_values
FROM (${rebased_index})
GROUP BY universe_id, sector_name
