SELECT task, model_name, scaler, count(*) AS n_results,
       first(result_id ORDER BY finished_at DESC, result_id DESC) AS latest_result_id,
       max(finished_at) AS latest_finished_at, max(r2) AS best_r2, max(accuracy) AS best_accuracy
FROM {{tidy_results}}
GROUP BY task, model_name, scaler
