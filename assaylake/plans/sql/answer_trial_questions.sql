WITH asked AS (
    SELECT * FROM research_questions WHERE measure = 'trials'
), severe AS (
    SELECT trial_id, count(DISTINCT report_id) AS n FROM adverse_events WHERE grade BETWEEN 3 AND 5 GROUP BY ALL
), matches AS (
    SELECT question_id, top_n, trials.*, enrollment > 0 AND responders BETWEEN 0 AND enrollment AS evaluable
    FROM asked, trials
    WHERE (coalesce(len(cancer_types), 0) = 0 OR list_contains(cancer_types, indication))
      AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
      AND (coalesce(len(phases), 0) = 0 OR list_contains(phases, phase))
      AND (coalesce(len(drugs), 0) = 0 OR list_contains([lower(trim(name)) FOR name IN drugs], lower(trim(drug))))
      AND (year_from IS NULL OR year(start_date) >= year_from)
      AND (year_to IS NULL OR year(start_date) <= year_to)
), totals AS (
    SELECT question_id, count(*) AS n_trials, sum(enrollment) FILTER (enrollment > 0) AS enrolled, sum(n) AS n_severe,
           sum(responders) FILTER (evaluable) / sum(enrollment) FILTER (evaluable) AS orr,
           median(pfs_months) AS median_pfs, median(os_months) AS median_os
    FROM matches LEFT JOIN severe USING (trial_id)
    GROUP BY ALL
), listed AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY start_date DESC NULLS LAST, trial_id) AS place
    FROM matches
    QUALIFY place <= coalesce(top_n, 5)
)
SELECT question_id, coalesce(place, 0)::INT AS rank, trial_id, drug, phase, start_date,
       coalesce(n_trials, 0) AS n_trials, coalesce(enrolled, 0)::BIGINT AS enrolled,
       coalesce(n_severe, 0)::BIGINT AS n_severe, orr, median_pfs, median_os
FROM asked LEFT JOIN totals USING (question_id) LEFT JOIN listed USING (question_id)
