WITH split AS (
    SELECT line_id,
        list_transform(string_split(raw_line, ','), lambda x: trim(x, E' \t\r')) AS f
    FROM bar_lines WHERE ends_with(file_name, '.csv')
), judged AS (
    SELECT *, try_cast(f[3] AS DOUBLE) AS number,
        CASE WHEN len(f) <> 4 THEN 'field_count'
             WHEN f[1] = '' THEN 'code'
             WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') OR starts_with(f[2], '0000')
                  OR try_cast(f[2] AS DATE) IS NULL THEN 'date'
             WHEN NOT regexp_full_match(f[3], '|NaN|-?\d+(\.\d+)?') THEN 'close'
             WHEN NOT regexp_full_match(f[4], '\d{0,18}') THEN 'volume' END AS problem
    FROM split WHERE f <> [''] AND f <> ['code', 'date', 'close', 'volume']
)
SELECT line_id,
    CASE WHEN problem IS NULL THEN f[1] END AS code,
    CASE WHEN problem IS NULL THEN try_cast(f[2] AS DATE) END AS trade_date,
    CASE WHEN problem IS NULL AND isfinite(number) THEN number END AS close_price,
    CASE WHEN problem IS NULL THEN try_cast(f[4] AS BIGINT) END AS volume,
    problem
FROM judged
