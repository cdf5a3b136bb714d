-- uses: cases
WITH daily AS (
    SELECT cancer_type, follow_up, count(*) AS n, count(*) FILTER (died) AS deaths,
           sum(count(*)) OVER (PARTITION BY cancer_type ORDER BY follow_up DESC) AS at_risk
    FROM cases WHERE follow_up >= 0 AND died IS NOT NULL AND cancer_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT cancer_type, horizon_days, coalesce(sum(n) FILTER (follow_up >= horizon_days), 0)::BIGINT AS n_at_risk,
       coalesce(sum(deaths) FILTER (follow_up < horizon_days), 0)::BIGINT AS n_died,
       coalesce(product(1 - deaths / at_risk) FILTER (follow_up < horizon_days), 1) AS survival
FROM daily, unnest([365, 730, 1096, 1461, 1826]) AS horizons(horizon_days)
GROUP BY 1, 2
