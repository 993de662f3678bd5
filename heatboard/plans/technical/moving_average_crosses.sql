WITH means AS (
    SELECT code, trade_date, n,
        CASE WHEN count(close_price) OVER w < n THEN NULL
             WHEN min(close_price) OVER w = max(close_price) OVER w THEN close_price
             ELSE sum(close_price) OVER w / n END AS mean
    FROM (SELECT *, unnest([5, 25, 75]) AS n FROM (${current_bars}))
    WINDOW w AS (PARTITION BY code, n ORDER BY trade_date ROWS (n - 1) PRECEDING)
)
SELECT code, trade_date, fast.n AS fast_n, slow.n AS slow_n,
    CASE WHEN fast.mean > slow.mean AND lag(fast.mean <= slow.mean) OVER p THEN 'golden'
         WHEN fast.mean < slow.mean AND lag(fast.mean >= slow.mean) OVER p THEN 'dead' END AS kind,
    fast.mean AS fast_ma, slow.mean AS slow_ma
FROM means fast JOIN means slow USING (code, trade_date)
WHERE (fast.n = 5 AND slow.n = 25) OR (fast.n = 25 AND slow.n = 75)
WINDOW p AS (PARTITION BY code, fast.n ORDER BY trade_date)
QUALIFY kind IS NOT NULL
