-- Every name of an enclosing table `records` on its universe's axis, unless names clash there.
WITH charted AS (
    SELECT * FROM records WHERE universe_id NOT IN (
        SELECT universe_id FROM records
        GROUP BY universe_id, sector_name, trade_date HAVING count(*) > 1)
), axis AS (
    SELECT * FROM (SELECT DISTINCT universe_id, trade_date FROM charted)
    QUALIFY row_number() OVER (PARTITION BY universe_id ORDER BY trade_date DESC) <= 300
), indexed AS (
    SELECT universe_id, sector_name, trade_date, row_number() OVER w::INT AS date_no, close_price,
        round_even(close_price / nullif(first_value(close_price) OVER w, 0) * 100 * 100, 0) / 100
            AS index_value
    FROM (SELECT DISTINCT universe_id, sector_name FROM charted)
    JOIN axis USING (universe_id)
    LEFT JOIN charted USING (universe_id, sector_name, trade_date)
    WINDOW w AS (PARTITION BY universe_id, sector_name ORDER BY trade_date)
)
SELECT *,
    last_value(index_value IGNORE NULLS) OVER (
        PARTITION BY universe_id, sector_name ORDER BY trade_date) AS filled_value
FROM indexed
