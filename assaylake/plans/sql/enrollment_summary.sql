-- uses: named_trials
SELECT phase, year(start_date)::INT AS start_year, count(*) AS n_trials, count(known_enrollment) AS n_known,
       coalesce(sum(known_enrollment), 0)::BIGINT AS total_enrolled, avg(known_enrollment) AS mean_enrolled,
       min(known_enrollment) AS min_enrolled, max(known_enrollment) AS max_enrolled
FROM named_trials
GROUP BY ALL
