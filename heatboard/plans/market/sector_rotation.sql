WITH closes AS (
    SELECT universe_id, code, date_trunc('month', trade_date)::DATE AS month_start,
        arg_max(close_price, trade_date) AS month_close
    FROM (${current_records}) WHERE close_price > 0 GROUP BY ALL
), returns AS (
    SELECT universe_id, code, this.month_start,
        (this.month_close / prior.month_close - 1) * 100 AS return_pct
    FROM closes this JOIN closes prior USING (universe_id, code)
    WHERE prior.month_start + INTERVAL 1 MONTH = this.month_start
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY universe_id, month_start ORDER BY return_pct DESC)::INT
            AS rank_no,
        count(*) OVER (PARTITION BY universe_id, month_start)::INT AS n_ranked
    FROM returns
)
SELECT this.*, prior.rank_no AS previous_rank, prior.rank_no - this.rank_no AS rank_gain
FROM ranked this LEFT JOIN ranked prior
    ON prior.universe_id = this.universe_id AND prior.code = this.code
    AND prior.month_start + INTERVAL 1 MONTH = this.month_start
