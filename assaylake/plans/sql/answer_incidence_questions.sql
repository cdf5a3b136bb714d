-- uses: cases
WITH cells AS (
    SELECT question_id, measure, cancer_types, top_n, populations.*
    FROM research_questions, populations
    WHERE measure IN ('incidence', 'mortality') AND people > 0
      AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
      AND (coalesce(len(sexes), 0) = 0 OR list_contains(sexes, sex))
      AND (coalesce(len(age_bands), 0) = 0 OR list_contains(age_bands, age_band))
      AND pop_year BETWEEN coalesce(year_from, pop_year) AND coalesce(year_to, pop_year)
), dated AS (
    SELECT 'incidence' AS measure, country, sex, age_band, cancer_type, pop_year FROM cases
    UNION ALL
    SELECT 'mortality', country, sex, age_band, cancer_type, year(last_seen_on) FROM cases WHERE died
), counted AS (
    SELECT question_id, country, count(*) AS n
    FROM cells JOIN dated USING (measure, country, sex, age_band, pop_year)
    WHERE coalesce(len(cancer_types), 0) = 0 OR list_contains(cancer_types, cancer_type)
    GROUP BY ALL
), rates AS (
    SELECT question_id, top_n, country, coalesce(n, 0) AS n_cases, person_years, 1e5 * n_cases / person_years AS rate
    FROM (SELECT question_id, top_n, country, sum(people)::BIGINT AS person_years FROM cells GROUP BY ALL)
    LEFT JOIN counted USING (question_id, country)
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY rate DESC, country))::INT AS rank,
       country, n_cases, person_years, rate
FROM rates
QUALIFY top_n IS NULL OR rank <= top_n
