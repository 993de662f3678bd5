-- Each instrument with the latest response for its ticker.
SELECT * FROM instruments JOIN quote_responses ON ticker = code || '.T'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY requested_at DESC, response_id DESC) = 1
