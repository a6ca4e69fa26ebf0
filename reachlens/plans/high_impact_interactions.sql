-- Per platform, the post types with the largest comments and shares weights (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), c AS (
  SELECT platform, post_type, beta_comments,
         row_number() OVER (PARTITION BY platform ORDER BY beta_comments DESC, post_type) AS rc,
         gamma_shares, row_number() OVER (PARTITION BY platform ORDER BY gamma_shares DESC, post_type) AS rs
  FROM run
)
SELECT a.platform, a.post_type AS comments_post_type, round_even(a.beta_comments, 4) AS comments_weight,
       b.post_type AS shares_post_type, round_even(b.gamma_shares, 4) AS shares_weight
FROM c a JOIN c b ON a.platform = b.platform AND a.rc = 1 AND b.rs = 1
