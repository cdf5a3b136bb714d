-- uses: named_trials
WITH weighted AS (
    SELECT drug, ln(hazard_ratio) AS effect, 1 / ((ln(hr_high) - ln(hr_low)) / 3.92) ** 2 AS weight
    FROM named_trials
    WHERE drug IS NOT NULL AND hr_low > 0 AND hr_high > hr_low AND hazard_ratio BETWEEN hr_low AND hr_high
)
SELECT drug, n_trials, exp(m) AS pooled_hr, exp(m - 1.96 / sqrt(w)) AS ci_low, exp(m + 1.96 / sqrt(w)) AS ci_high
FROM (SELECT drug, count(*) AS n_trials, sum(weight) AS w, sum(weight * effect) / w AS m FROM weighted GROUP BY drug)
