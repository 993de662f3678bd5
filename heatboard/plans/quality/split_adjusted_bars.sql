WITH splits AS (
    SELECT * FROM (
        SELECT * FROM corporate_actions
        QUALIFY row_number() OVER (
            PARTITION BY code, ex_date ORDER BY announced_at DESC, action_id DESC) = 1)
    WHERE isfinite(split_factor) AND split_factor > 0
), levels AS (
    SELECT code, trade_date, close_price, volume, lag(trade_date) OVER series AS previous_date,
        ln(quantile_disc(close_price, 0.5) OVER earlier) AS old_level,
        ln(quantile_disc(close_price, 0.5) OVER later) AS new_level,
        count(*) OVER earlier + count(*) OVER later = 10 AS is_complete
    FROM (${priced_bars})
    WINDOW series AS (PARTITION BY code ORDER BY trade_date),
        earlier AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shifts AS (
    SELECT *, old_level - new_level AS shift, (
        SELECT nullif(product(split_factor), 0) FROM splits
        WHERE splits.code = levels.code AND ex_date > previous_date AND ex_date <= trade_date
    ) AS announced
    FROM levels
), signs AS (
    SELECT *,
        coalesce(abs(shift - ln(announced)) <= ln(1.08)
            AND abs(shift - ln(announced)) < abs(shift), false) AS is_announced,
        coalesce(abs(shift) >= ln(1.5)
            AND abs(ln(close_price) - new_level) < abs(ln(close_price) - old_level),
            false) AS is_shift,
        (SELECT min(usual) FROM unnest([2, 3, 4, 5, 10, 1/2, 1/3, 1/4, 1/5, 1/10]) factors(usual)
         WHERE is_complete AND abs(shift - ln(usual)) <= ln(1.08)) AS fitting
    FROM shifts
), verdicts AS (
    SELECT *,
        CASE WHEN is_announced THEN 'announced'
             WHEN NOT is_shift OR bool_or(is_shift) OVER earlier
                  OR bool_or(is_announced) OVER around THEN NULL
             WHEN fitting IS NULL THEN 'doubtful' ELSE 'inferred' END AS basis
    FROM signs
    WINDOW earlier AS (
            PARTITION BY code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        around AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
)
SELECT code, trade_date, close_price, volume,
    CASE basis WHEN 'announced' THEN announced WHEN 'inferred' THEN fitting END AS split, basis,
    coalesce(product(split) OVER (
        PARTITION BY code ORDER BY trade_date
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor,
    close_price / factor AS adjusted_close, volume * factor AS adjusted_volume
FROM verdicts
