-- Leaders, mean weights and dominance counts per platform of the newest run (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), c AS (
  SELECT platform, post_type, beta_comments, gamma_shares,
         row_number() OVER (PARTITION BY platform ORDER BY beta_comments DESC, post_type) AS rc,
         row_number() OVER (PARTITION BY platform ORDER BY gamma_shares DESC, post_type) AS rs
  FROM run
), lead AS (
  SELECT platform, alpha_likes, beta_comments, gamma_shares, r_squared,
         CASE WHEN alpha_likes >= beta_comments AND alpha_likes >= gamma_shares THEN 'L'
              WHEN beta_comments >= gamma_shares THEN 'C' ELSE 'S' END AS lead
  FROM run
), s AS (
  SELECT platform, round_even(avg(alpha_likes), 4) AS avg_alpha_likes, round_even(avg(beta_comments), 4) AS avg_beta_comments,
         round_even(avg(gamma_shares), 4) AS avg_gamma_shares, round_even(avg(r_squared), 4) AS avg_r_squared,
         count(*) AS total_segments, count(*) FILTER (WHERE lead = 'L') AS likes_dominant,
         count(*) FILTER (WHERE lead = 'C') AS comments_dominant, count(*) FILTER (WHERE lead = 'S') AS shares_dominant
  FROM lead GROUP BY platform
)
SELECT a.platform, a.post_type AS comments_post_type, round_even(a.beta_comments, 4) AS comments_weight,
       b.post_type AS shares_post_type, round_even(b.gamma_shares, 4) AS shares_weight,
       s.avg_alpha_likes, s.avg_beta_comments, s.avg_gamma_shares, s.avg_r_squared, s.total_segments,
       s.likes_dominant, s.comments_dominant, s.shares_dominant
FROM c a JOIN c b ON a.platform = b.platform AND a.rc = 1 AND b.rs = 1 JOIN s ON s.platform = a.platform
