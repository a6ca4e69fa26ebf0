-- Rows of the winning run among the newest linear and newest forest runs (DuckDB).
WITH lin AS (
  SELECT * FROM model_weights WHERE run_id = (SELECT run_id FROM model_weights WHERE model_type = 'linear' ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), rf AS (
  SELECT * FROM model_weights WHERE run_id = (SELECT run_id FROM model_weights WHERE model_type = 'rf' ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), s AS (
  SELECT (SELECT avg(r_squared) FROM lin) AS ls, (SELECT count(r_squared) FROM lin) AS ln,
         (SELECT avg(r_squared) FROM rf) AS rs, (SELECT count(r_squared) FROM rf) AS rn
), win AS (
  SELECT CASE WHEN rn > 0 AND (ln = 0 OR rs > ls) THEN 'rf' ELSE 'linear' END AS w FROM s
)
SELECT run_id, platform, post_type, alpha_likes, beta_comments, gamma_shares, alpha_raw, beta_raw, gamma_raw,
       intercept, r_squared, n_samples, model_type, target_col
FROM (SELECT * FROM lin UNION ALL SELECT * FROM rf) c WHERE c.model_type = (SELECT w FROM win)
