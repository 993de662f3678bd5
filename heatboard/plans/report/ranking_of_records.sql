-- The overheated top three of an enclosing table `records`.
WITH closing AS (
    SELECT universe_id, sector_name, index_value FROM (${index_of_records})
    QUALIFY date_no = max(date_no) OVER (PARTITION BY universe_id)
), newest AS (
    SELECT * FROM records
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY universe_id, code)
)
SELECT universe_id,
    row_number() OVER (
        PARTITION BY universe_id ORDER BY index_value DESC NULLS LAST, code)::INT AS rank_no,
    code, sector_name, index_value, round_even(index_value * 10, 0) / 10 AS index_shown, rsi
FROM newest JOIN closing USING (universe_id, sector_name)
WHERE rsi >= 70 OR pct_b > 1
QUALIFY rank_no <= 3
