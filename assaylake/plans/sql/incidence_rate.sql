-- uses: cases
SELECT country, pop_year, cancer_type, count(case_id) AS n_cases, people,
       if(people > 0, 100000 * n_cases / people, NULL) AS rate
FROM (SELECT country, pop_year, coalesce(sum(people), 0)::BIGINT AS people FROM populations GROUP BY ALL)
CROSS JOIN (SELECT DISTINCT cancer_type FROM cases WHERE cancer_type IS NOT NULL)
LEFT JOIN cases USING (country, pop_year, cancer_type)
GROUP BY country, pop_year, cancer_type, people
