WITH changes AS (SELECT * FROM (${current_records}) WHERE change_pct IS NOT NULL)
SELECT universe_id, a.code AS code_a, b.code AS code_b, count(*) AS n_dates,
    CASE WHEN min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
         THEN corr(a.change_pct, b.change_pct) END AS correlation,
    count(*) FILTER (sign(a.change_pct) * sign(b.change_pct) > 0) AS n_same_sign
FROM changes a JOIN changes b USING (universe_id, trade_date)
WHERE a.code < b.code
GROUP BY universe_id, a.code, b.code HAVING count(*) >= 25
