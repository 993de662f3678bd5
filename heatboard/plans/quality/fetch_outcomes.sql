WITH attempts AS (
    SELECT code, universe_id,
        count(DISTINCT response_id) AS n_attempts,
        count(DISTINCT response_id) FILTER (error_text IS NOT NULL) AS n_errors,
        max(requested_at) FILTER (error_text IS NULL AND len(bars) > 0) AS last_good_at
    FROM instruments LEFT JOIN quote_responses ON ticker = code || '.T'
    GROUP BY ALL
)
SELECT code, universe_id,
    CASE WHEN n_attempts = 0 THEN 'unanswered' WHEN error_text IS NOT NULL THEN 'failed'
         WHEN len(bars) > 0 THEN 'ok' ELSE 'empty' END AS outcome,
    n_attempts, n_errors,
    CASE WHEN outcome = 'ok' THEN len(bars) ELSE 0 END::INT AS n_bars, last_good_at
FROM attempts LEFT JOIN (${latest_answers}) USING (code, universe_id)
