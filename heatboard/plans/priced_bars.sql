-- The current bars that have a positive close.
SELECT * FROM (${current_bars}) WHERE close_price > 0
