SELECT trial_id, date_trunc('month', reported_at)::DATE AS month_start, count(*) AS n_severe,
       count(*) FILTER (grade = 5) AS n_fatal, list(reported_at ORDER BY reported_at)[3] AS raised_at, drug, sponsor
FROM (SELECT DISTINCT * FROM adverse_events WHERE grade BETWEEN 3 AND 5) LEFT JOIN trials USING (trial_id)
GROUP BY trial_id, month_start, drug, sponsor
HAVING n_severe >= 3
