WITH records AS (${current_records})
SELECT * FROM (${ranking_of_records})
