WITH RECURSIVE links AS MATERIALIZED (
    SELECT universe_id, unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS other
    FROM (${pair_correlations}) WHERE round(correlation, 6) >= 0.6
), reach AS (
    SELECT universe_id, code, code AS reached FROM archived_records WHERE trade_date IS NOT NULL
    UNION
    SELECT reach.universe_id, reach.code, other
    FROM reach JOIN links ON links.universe_id = reach.universe_id AND links.code = reached
), named AS (SELECT universe_id, code, min(reached) AS cluster_code FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY universe_id, cluster_code) AS cluster_size,
    (SELECT count(*) FROM links
     WHERE links.universe_id = named.universe_id AND links.code = named.code) AS n_links
FROM named
