-- Accuracy, precision, recall and F1 of predicted trending flags (DuckDB).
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
), t AS (
  SELECT platform, post_type, quantile_cont(actual, 0.9) AS ta, quantile_cont(predicted, 0.9) AS tp
  FROM scored WHERE platform IS NOT NULL AND post_type IS NOT NULL GROUP BY ALL
), f AS (
  SELECT CASE WHEN actual >= ta THEN 1 ELSE 0 END AS af, CASE WHEN predicted >= tp THEN 1 ELSE 0 END AS pf
  FROM scored LEFT JOIN t ON scored.platform = t.platform AND scored.post_type = t.post_type
), cm AS (
  SELECT count(*) FILTER (WHERE af = 0 AND pf = 0) AS tn, count(*) FILTER (WHERE af = 0 AND pf = 1) AS fp,
         count(*) FILTER (WHERE af = 1 AND pf = 0) AS fn, count(*) FILTER (WHERE af = 1 AND pf = 1) AS tp
  FROM f
), m AS (
  SELECT CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, tp, fn FROM cm
)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       100.0 * recall AS accuracy_percentage, tp + fn AS total_actual_trending, tp AS correctly_identified
FROM m
