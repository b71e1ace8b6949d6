WITH due AS (
    SELECT *
    FROM unnest(['eff', 'dpr', 'matchup', 'playoff']) t (task),
         unnest(['linear', 'forest', 'boosting', 'kernel', 'ridge', 'lasso', 'neural']) m (model_name)
    UNION ALL
    SELECT 'playoff', unnest(['linear_svc', 'bayes', 'neighbors', 'kernel_svc', 'voting'])
)
SELECT run_id, task, model_name, scaler
FROM (SELECT DISTINCT run_id FROM model_results), due,
     unnest(['None', 'standard', 'minmax', 'robust', 'maxabs', 'unit']) s (scaler)
EXCEPT
SELECT run_id, task, model_name, scaler FROM {{tidy_results}}
