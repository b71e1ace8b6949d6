WITH results AS {{tidy_results}},
chosen AS (
    SELECT run_id, task, model_name, scaler,
           NOT (task IN ('eff', 'dpr', 'matchup') AND model_name = 'forest' AND scaler = 'robust'
                OR task = 'playoff' AND model_name = 'lasso' AND scaler = 'None') AS is_fallback
    FROM results
    QUALIFY row_number() OVER (PARTITION BY run_id, task
                               ORDER BY is_fallback, finished_at, result_id) = 1
)
SELECT chosen.*, result_id, r2
FROM chosen JOIN results USING (run_id, task, model_name, scaler)
QUALIFY row_number() OVER (PARTITION BY run_id, task ORDER BY finished_at DESC, result_id DESC) = 1
