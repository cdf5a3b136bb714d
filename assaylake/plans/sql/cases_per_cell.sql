-- Cases of each counted type in each inhabited cell of the population.
-- uses: cases
WITH cells AS (FROM populations WHERE people > 0),
counted AS (FROM cases SEMI JOIN cells USING (country, pop_year, sex, age_band))
SELECT country, pop_year, sex, age_band, cancer_type, people, count(case_id) AS n
FROM cells
CROSS JOIN (SELECT DISTINCT cancer_type FROM counted WHERE cancer_type IS NOT NULL)
LEFT JOIN counted USING (country, pop_year, sex, age_band, cancer_type)
GROUP BY ALL
