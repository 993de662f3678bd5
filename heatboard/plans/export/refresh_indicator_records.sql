WITH bars AS (${upsert_bar_updates})
SELECT * FROM (${records_of_bars})
