-- uses: cases
SELECT cancer_type, country, count(*) FILTER (follow_up >= 1826) AS n_survived,
       count(*) FILTER (follow_up < 1826 AND died) AS n_died,
       count(*) FILTER (follow_up < 1826 AND NOT died) AS n_censored,
       n_survived / nullif(n_survived + n_died, 0) AS survival
FROM cases
WHERE follow_up >= 0 AND died IS NOT NULL
GROUP BY 1, 2
