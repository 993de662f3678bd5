WITH records AS (${current_records}),
axis AS (
    SELECT universe_id, trade_date,
        min(trade_date) OVER (PARTITION BY universe_id ORDER BY trade_date ROWS 299 PRECEDING)
            AS base_date
    FROM (SELECT DISTINCT universe_id, trade_date FROM records)
), candidates AS (
    SELECT universe_id, trade_date, code, base_date, rsi,
        round_even(close_price / nullif(base, 0) * 100 * 100, 0) / 100 AS index_value
    FROM records JOIN axis USING (universe_id, trade_date)
    LEFT JOIN (SELECT universe_id, code, trade_date AS base_date, close_price AS base FROM records)
        USING (universe_id, code, base_date)
    WHERE status = 'overheated'
)
SELECT universe_id, trade_date,
    row_number() OVER (
        PARTITION BY universe_id, trade_date
        ORDER BY index_value DESC NULLS LAST, code)::INT AS rank_no,
    code, base_date, index_value, rsi
FROM candidates QUALIFY rank_no <= 3
