-- uses: cases_per_cell
WITH yearly AS (
    SELECT cancer_type, sex, age_band, pop_year, sum(n)::BIGINT AS n_cases, sum(people)::BIGINT AS people,
           100000 * sum(n) / sum(people) AS rate
    FROM cases_per_cell GROUP BY 1, 2, 3, 4
)
SELECT a.*, a.rate - max(b.rate) FILTER (b.pop_year = a.pop_year - 1) AS yearly_change, avg(b.rate) AS mean_3y
FROM yearly a JOIN yearly b USING (cancer_type, sex, age_band)
WHERE a.pop_year - b.pop_year BETWEEN 0 AND 2
GROUP BY 1, 2, 3, 4, 5, 6, 7
