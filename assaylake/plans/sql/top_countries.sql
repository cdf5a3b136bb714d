-- uses: country_comparison
SELECT cancer_type, (row_number() OVER (PARTITION BY cancer_type ORDER BY rate DESC, country))::INT AS rank,
       country, n_cases, rate
FROM country_comparison
QUALIFY rank <= 5
