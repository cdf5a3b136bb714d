-- uses: cases, incidence_rate
SELECT country, pop_year, cancer_type, count(case_id) AS n_deaths, people,
       if(people > 0, 100000 * n_deaths / people, NULL) AS rate
FROM incidence_rate
LEFT JOIN (SELECT * REPLACE (year(last_seen_on) AS pop_year) FROM cases WHERE died)
    USING (country, pop_year, cancer_type)
GROUP BY country, pop_year, cancer_type, people
