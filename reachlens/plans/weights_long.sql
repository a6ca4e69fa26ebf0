-- Normalized weights in long form (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT platform, post_type, 'Likes (α)' AS weight_type, alpha_likes AS weight_value FROM run
UNION ALL SELECT platform, post_type, 'Comments (β)', beta_comments FROM run
UNION ALL SELECT platform, post_type, 'Shares (γ)', gamma_shares FROM run
