SELECT indication, count(*) FILTER (phase = 'I') AS phase_1, count(*) FILTER (phase = 'II') AS phase_2,
       count(*) FILTER (phase = 'III') AS phase_3, count(*) FILTER (phase = 'IV') AS phase_4,
       count(*) FILTER (phase IS NULL OR phase NOT IN ('I', 'II', 'III', 'IV')) AS phase_other, count(*) AS n_trials
FROM trials
GROUP BY indication
