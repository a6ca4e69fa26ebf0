-- The newest run's 13 result columns as stored (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT platform, post_type, alpha_likes, beta_comments, gamma_shares, alpha_raw, beta_raw, gamma_raw,
       intercept, r_squared, n_samples, model_type, target_col
FROM run
