-- The whole report document of every universe, from the quote service's answers.
WITH records AS (
    SELECT exported.*, universe_id
    FROM (${export_from_responses}) exported JOIN instruments USING (code)
    QUALIFY bar_no = max(bar_no) OVER (PARTITION BY code, trade_date)
)
SELECT * FROM (${documents_of_records})
