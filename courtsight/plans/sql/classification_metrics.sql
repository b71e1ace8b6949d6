WITH picks AS (
    SELECT 'form' AS picker, season, predicted_playoff || playoff AS cell FROM {{form_playoff_picks}}
    UNION ALL SELECT 'record', season, predicted_playoff || playoff FROM {{top_eight_labels}}
)
SELECT picker, season,
       count(*) FILTER (cell = 'YY') AS tp, count(*) FILTER (cell = 'YN') AS fp,
       count(*) FILTER (cell = 'NY') AS fn, count(*) FILTER (cell = 'NN') AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS prec,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM picks WHERE cell IS NOT NULL
GROUP BY picker, season
