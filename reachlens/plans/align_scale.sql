-- Test predictions of the newest linear run shifted into the target's 1st-99th percentile range (DuckDB).
WITH run AS (
  SELECT * FROM model_weights WHERE run_id = (
    SELECT run_id FROM model_weights WHERE model_type = 'linear' ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), lk AS (
  SELECT r.platform, r.post_type,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN alpha_raw ELSE alpha_likes END AS a,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN beta_raw ELSE beta_comments END AS b,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN gamma_raw ELSE gamma_shares END AS g,
         CASE WHEN alpha_raw IS NOT NULL AND beta_raw IS NOT NULL AND gamma_raw IS NOT NULL AND intercept IS NOT NULL THEN intercept ELSE 0.0 END AS i
  FROM run r JOIN (SELECT platform, post_type FROM run GROUP BY ALL HAVING count(*) = 1) u
    ON r.platform = u.platform AND r.post_type = u.post_type
), p AS (
  SELECT post_id, batch_id, platform, post_type, ln(reach + 1) AS actual,
         CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS l,
         CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END AS c,
         CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END AS s
  FROM new_posts WHERE reach IS NOT NULL
), scored AS (
  SELECT p.*, CASE WHEN lk.platform IS NULL THEN 0.0 ELSE lk.i + lk.a * p.l + lk.b * p.c + lk.g * p.s END AS predicted
  FROM p LEFT JOIN lk ON p.platform = lk.platform AND p.post_type = lk.post_type
  WHERE lk.platform IS NULL OR (p.l IS NOT NULL AND p.c IS NOT NULL AND p.s IS NOT NULL)
), rng AS (
  SELECT quantile_cont(actual, 0.01) AS p01, quantile_cont(actual, 0.99) AS p99, avg(predicted) AS mp, avg(actual) AS ma FROM scored
), al AS (
  SELECT scored.*, CASE WHEN mp >= p01 AND mp <= p99 THEN 0.0 ELSE ma - mp END AS shift FROM scored, rng
)
SELECT post_id, batch_id, actual, predicted, predicted + shift AS aligned, shift FROM al
