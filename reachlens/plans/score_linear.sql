-- New posts scored with the newest run of either family as linear coefficients (DuckDB).
WITH run AS (
  SELECT * FROM model_weights WHERE run_id = (
    SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), lk AS (
  SELECT r.platform, r.post_type,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN alpha_raw ELSE alpha_likes END AS a,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN beta_raw ELSE beta_comments END AS b,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN gamma_raw ELSE gamma_shares END AS g,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN intercept ELSE 0.0 END AS i
  FROM run r JOIN (SELECT platform, post_type FROM run GROUP BY ALL HAVING count(*) = 1) u
    ON r.platform = u.platform AND r.post_type = u.post_type
)
SELECT n.post_id, n.batch_id, lk.platform IS NOT NULL AS matched,
       CASE WHEN lk.platform IS NULL THEN 0.0
            WHEN n.likes >= 0 AND n.comments >= 0 AND n.shares >= 0
            THEN lk.i + lk.a * ln(ln(n.likes + 1) + 1) + lk.b * ln(ln(n.comments + 1) + 1) + lk.g * ln(ln(n.shares + 1) + 1)
       END AS score
FROM new_posts n LEFT JOIN lk ON n.platform = lk.platform AND n.post_type = lk.post_type
