-- uses: cases, named_trials
SELECT country, cancer_type, count(case_id) AS n_cases, count(*) FILTER (died) AS n_deaths, count(trial_id) AS n_trials,
       coalesce(sum(known_enrollment), 0)::BIGINT AS enrolled,
       1000 * n_trials / nullif(n_cases, 0) AS trials_per_1000_cases
FROM (FROM cases UNION ALL BY NAME SELECT *, indication AS cancer_type FROM named_trials)
WHERE country IS NOT NULL AND cancer_type IS NOT NULL
GROUP BY 1, 2
