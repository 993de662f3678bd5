-- Each record with its return to the record 1, 5, 25 and 75 places on, if both closes are positive.
SELECT *, (later / close_price - 1) * 100 AS forward_return
FROM (
    SELECT *,
        lead(close_price, horizon) OVER (
            PARTITION BY universe_id, code, horizon ORDER BY trade_date) AS later
    FROM (SELECT *, unnest([1, 5, 25, 75]) AS horizon FROM (${current_records})))
WHERE close_price > 0 AND later > 0
