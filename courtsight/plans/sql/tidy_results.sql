SELECT DISTINCT result_id, run_id, task, model_name, coalesce(scaler, 'None') AS scaler,
       finished_at, best_params,
       if(isnan(best_score), NULL, best_score) AS best_score,
       if(isnan(mae), NULL, mae) AS mae,
       if(isnan(mse), NULL, mse) AS mse,
       if(isnan(rmse), NULL, rmse) AS rmse,
       if(isnan(r2), NULL, r2) AS r2,
       if(isnan(accuracy), NULL, accuracy) AS accuracy,
       if(isnan(recall), NULL, recall) AS recall,
       if(isnan(prec), NULL, prec) AS prec,
       if(isnan(f1), NULL, f1) AS f1
FROM model_results
