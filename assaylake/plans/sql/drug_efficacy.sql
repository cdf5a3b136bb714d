-- uses: named_trials
SELECT drug, indication, count(*) AS n_trials, count(*) FILTER (evaluable) AS n_evaluable,
       sum(responders) FILTER (evaluable) / sum(enrollment) FILTER (evaluable) AS orr,
       median(pfs_months) AS median_pfs, median(os_months) AS median_os
FROM (SELECT *, enrollment > 0 AND responders BETWEEN 0 AND enrollment AS evaluable FROM named_trials)
GROUP BY ALL
