-- uses: incidence_rate
SELECT *, 100000 * n_cases / person_years AS rate,
       100000 * sum(n_cases) OVER of_type / sum(person_years) OVER of_type AS pooled_rate,
       rate / nullif(pooled_rate, 0) AS rate_ratio
FROM (
    SELECT cancer_type, country, sum(n_cases)::BIGINT AS n_cases, sum(people)::BIGINT AS person_years
    FROM incidence_rate WHERE people > 0 GROUP BY ALL
)
WINDOW of_type AS (PARTITION BY cancer_type)
