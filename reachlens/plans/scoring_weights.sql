-- Scoring lookup of the newest run (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT platform, post_type, model_type,
       CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN alpha_raw ELSE alpha_likes END AS alpha,
       CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN beta_raw ELSE beta_comments END AS beta,
       CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN gamma_raw ELSE gamma_shares END AS gamma,
       CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN intercept ELSE 0.0 END AS intercept,
       count(*) OVER (PARTITION BY platform, post_type) > 1 AS duplicate
FROM run
