-- uses: named_trials
SELECT drug, term, n_reports, (sum(n_reports) OVER (PARTITION BY drug))::BIGINT AS drug_reports,
       (sum(n_reports) OVER (PARTITION BY term) - n_reports)::BIGINT AS other_reports,
       (sum(n_reports) OVER () - drug_reports)::BIGINT AS other_total,
       n_reports * other_total / nullif(drug_reports * other_reports, 0) AS prr,
       coalesce(n_reports >= 3 AND prr >= 2, false) AS is_signal
FROM (
    SELECT drug, term, count(DISTINCT report_id) AS n_reports
    FROM adverse_events JOIN named_trials USING (trial_id)
    WHERE drug IS NOT NULL AND term IS NOT NULL
    GROUP BY ALL
)
