-- Five rows of the newest run with the highest R² (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT CAST(row_number() OVER (ORDER BY r_squared DESC, platform, post_type, n_samples DESC) AS INTEGER) AS rank,
       platform, post_type, r_squared, n_samples
FROM run WHERE r_squared IS NOT NULL
ORDER BY r_squared DESC, platform, post_type, n_samples DESC LIMIT 5
