-- Per platform mean weights and R² of the newest run (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT platform, round_even(avg(alpha_likes), 4) AS avg_alpha_likes, round_even(avg(beta_comments), 4) AS avg_beta_comments,
       round_even(avg(gamma_shares), 4) AS avg_gamma_shares, round_even(avg(r_squared), 4) AS avg_r_squared,
       count(*) AS total_segments
FROM run GROUP BY platform
