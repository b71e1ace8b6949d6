SELECT run_id, task, model_name, scaler, nullif(best_params, '') AS best_params,
       best_score, mae, mse, rmse, r2, accuracy, recall, prec, f1
FROM {{tidy_results}}
QUALIFY row_number() OVER (PARTITION BY run_id, task, model_name, scaler
                           ORDER BY finished_at DESC, result_id DESC) = 1
