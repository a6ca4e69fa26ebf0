-- Per feature, new-post values below or above the training range (DuckDB).
WITH tr AS (
  SELECT 'likes_log_log' AS feature, CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS v FROM raw_posts
  UNION ALL SELECT 'comments_log_log', CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END FROM raw_posts
  UNION ALL SELECT 'shares_log_log', CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END FROM raw_posts
), te AS (
  SELECT 'likes_log_log' AS feature, CASE WHEN likes >= 0 THEN ln(ln(likes + 1) + 1) END AS v FROM new_posts
  UNION ALL SELECT 'comments_log_log', CASE WHEN comments >= 0 THEN ln(ln(comments + 1) + 1) END FROM new_posts
  UNION ALL SELECT 'shares_log_log', CASE WHEN shares >= 0 THEN ln(ln(shares + 1) + 1) END FROM new_posts
), r AS (SELECT feature, min(v) AS train_min, max(v) AS train_max FROM tr GROUP BY feature)
SELECT r.feature, train_min, train_max, count(*) FILTER (WHERE v < train_min) AS n_below,
       count(*) FILTER (WHERE v > train_max) AS n_above,
       count(*) FILTER (WHERE v < train_min OR v > train_max) AS n_outliers, count(*) FILTER (WHERE v IS NULL) AS n_null
FROM r JOIN te ON r.feature = te.feature GROUP BY r.feature, train_min, train_max
