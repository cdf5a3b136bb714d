-- uses: named_trials
WITH per_trial AS (
    SELECT trial_id, drug, phase, enrollment, count(DISTINCT report_id) AS n,
           count(DISTINCT report_id) FILTER (grade BETWEEN 3 AND 5) AS severe
    FROM named_trials LEFT JOIN adverse_events USING (trial_id)
    WHERE enrollment > 0
    GROUP BY ALL
)
SELECT drug, phase, count(*) AS n_trials, sum(enrollment)::BIGINT AS enrolled, sum(n)::BIGINT AS n_events,
       sum(severe)::BIGINT AS n_severe, 100 * n_events / enrolled AS events_per_100,
       100 * n_severe / enrolled AS severe_per_100
FROM per_trial
GROUP BY 1, 2
