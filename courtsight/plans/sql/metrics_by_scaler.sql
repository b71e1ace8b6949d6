SELECT result_id, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
       run_id, model_name, scaler, unnest([accuracy, prec, recall, f1]) AS score
FROM {{tidy_results}} WHERE task = 'playoff'
