-- Per platform, rows led by each interaction (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), l AS (
  SELECT platform, CASE WHEN alpha_likes >= beta_comments AND alpha_likes >= gamma_shares THEN 'L'
                        WHEN beta_comments >= gamma_shares THEN 'C' ELSE 'S' END AS lead
  FROM run
)
SELECT platform, count(*) FILTER (WHERE lead = 'L') AS likes_dominant,
       count(*) FILTER (WHERE lead = 'C') AS comments_dominant, count(*) FILTER (WHERE lead = 'S') AS shares_dominant
FROM l GROUP BY platform
