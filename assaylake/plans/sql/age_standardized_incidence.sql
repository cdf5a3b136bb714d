-- uses: cases_per_cell
WITH weights AS (
    SELECT age_band, sum(people) / sum(sum(people)) OVER () AS weight
    FROM populations WHERE people > 0 GROUP BY age_band
), bands AS (
    SELECT country, cancer_type, age_band, sum(n) AS n, sum(people) AS people FROM cases_per_cell GROUP BY ALL
)
SELECT country, cancer_type, sum(n)::BIGINT AS n_cases, 100000 * sum(n) / sum(people) AS crude_rate,
       sum(weight * 100000 * n / people) AS standardized_rate
FROM bands JOIN weights USING (age_band)
GROUP BY ALL
