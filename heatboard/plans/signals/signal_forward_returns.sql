SELECT status, horizon, count(*) AS n_cases, avg(forward_return) AS mean_return,
    median(forward_return) AS median_return,
    count(*) FILTER (forward_return > 0) / count(*) AS share_up
FROM (${forward_returns}) GROUP BY status, horizon
