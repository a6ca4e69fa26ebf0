-- Newest run's weights, normalized weights and R² rounded half to even (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT platform, post_type, round_even(alpha_likes, 4) AS alpha_likes, round_even(beta_comments, 4) AS beta_comments,
       round_even(gamma_shares, 4) AS gamma_shares, alpha_raw, beta_raw, gamma_raw, intercept,
       round_even(r_squared, 4) AS r_squared, n_samples, model_type, target_col
FROM run
