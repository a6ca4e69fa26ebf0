-- Segment z-scores weighted by the newest run's normalized weights, and the leading interaction (DuckDB).
WITH r AS (
  SELECT post_id, batch_id, platform, post_type,
         CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS l,
         CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END AS c,
         CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END AS s
  FROM raw_posts
), st AS (
  SELECT platform, post_type, count(l) AS nl, avg(l) AS ml, stddev_samp(l) AS sl,
         count(c) AS nc, avg(c) AS mc, stddev_samp(c) AS sc, count(s) AS ns, avg(s) AS ms, stddev_samp(s) AS ss
  FROM r WHERE platform IS NOT NULL AND post_type IS NOT NULL GROUP BY platform, post_type
), z AS (
  SELECT r.post_id, r.batch_id, r.platform, r.post_type,
         CASE WHEN nl >= 2 AND sl > 0 AND l IS NOT NULL THEN (l - ml) / sl ELSE 0.0 END AS zl,
         CASE WHEN nc >= 2 AND sc > 0 AND c IS NOT NULL THEN (c - mc) / sc ELSE 0.0 END AS zc,
         CASE WHEN ns >= 2 AND ss > 0 AND s IS NOT NULL THEN (s - ms) / ss ELSE 0.0 END AS zs
  FROM r LEFT JOIN st ON r.platform = st.platform AND r.post_type = st.post_type
), run AS (
  SELECT * FROM model_weights WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), w AS (
  SELECT platform, post_type, first(alpha_likes) AS a, first(beta_comments) AS b, first(gamma_shares) AS g
  FROM run GROUP BY platform, post_type HAVING count(*) = 1
), j AS (
  SELECT z.*, coalesce(w.a, 0.33) AS alpha, coalesce(w.b, 0.33) AS beta, coalesce(w.g, 0.34) AS gamma
  FROM z LEFT JOIN w ON z.platform = w.platform AND z.post_type = w.post_type
)
SELECT post_id, batch_id, alpha, beta, gamma, alpha * zl + beta * zc + gamma * zs AS weighted_score,
       CASE WHEN alpha >= beta AND alpha >= gamma THEN 'Likes' WHEN beta >= gamma THEN 'Comments' ELSE 'Shares' END AS primary_driver
FROM j
