-- uses: named_trials
SELECT sponsor, count(*) AS n_trials, count(DISTINCT drug) AS n_drugs,
       coalesce(sum(known_enrollment), 0)::BIGINT AS total_enrolled
FROM named_trials
GROUP BY sponsor
