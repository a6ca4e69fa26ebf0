-- Likes, comments and shares against reach: r, labels and summaries (DuckDB).
WITH p AS (
  SELECT 'likes' AS "column", regr_count(CAST(reach AS DOUBLE), CAST(likes AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, likes) >= 2 AND regr_sxx(reach, likes) > 0 AND regr_syy(reach, likes) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(likes AS DOUBLE)) END AS r,
         avg(CAST(likes AS DOUBLE)) AS x_mean, CASE WHEN count(likes) >= 2 THEN stddev_samp(CAST(likes AS DOUBLE)) END AS x_std,
         CAST(min(likes) AS DOUBLE) AS x_min, CAST(max(likes) AS DOUBLE) AS x_max,
         avg(CAST(reach AS DOUBLE)) AS y_mean, CASE WHEN count(reach) >= 2 THEN stddev_samp(CAST(reach AS DOUBLE)) END AS y_std,
         CAST(min(reach) AS DOUBLE) AS y_min, CAST(max(reach) AS DOUBLE) AS y_max FROM raw_posts
  UNION ALL
  SELECT 'comments' AS "column", regr_count(CAST(reach AS DOUBLE), CAST(comments AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, comments) >= 2 AND regr_sxx(reach, comments) > 0 AND regr_syy(reach, comments) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(comments AS DOUBLE)) END AS r,
         avg(CAST(comments AS DOUBLE)) AS x_mean, CASE WHEN count(comments) >= 2 THEN stddev_samp(CAST(comments AS DOUBLE)) END AS x_std,
         CAST(min(comments) AS DOUBLE) AS x_min, CAST(max(comments) AS DOUBLE) AS x_max,
         avg(CAST(reach AS DOUBLE)) AS y_mean, CASE WHEN count(reach) >= 2 THEN stddev_samp(CAST(reach AS DOUBLE)) END AS y_std,
         CAST(min(reach) AS DOUBLE) AS y_min, CAST(max(reach) AS DOUBLE) AS y_max FROM raw_posts
  UNION ALL
  SELECT 'shares' AS "column", regr_count(CAST(reach AS DOUBLE), CAST(shares AS DOUBLE)) AS n_pairs,
         CASE WHEN regr_count(reach, shares) >= 2 AND regr_sxx(reach, shares) > 0 AND regr_syy(reach, shares) > 0
              THEN corr(CAST(reach AS DOUBLE), CAST(shares AS DOUBLE)) END AS r,
         avg(CAST(shares AS DOUBLE)) AS x_mean, CASE WHEN count(shares) >= 2 THEN stddev_samp(CAST(shares AS DOUBLE)) END AS x_std,
         CAST(min(shares) AS DOUBLE) AS x_min, CAST(max(shares) AS DOUBLE) AS x_max,
         avg(CAST(reach AS DOUBLE)) AS y_mean, CASE WHEN count(reach) >= 2 THEN stddev_samp(CAST(reach AS DOUBLE)) END AS y_std,
         CAST(min(reach) AS DOUBLE) AS y_min, CAST(max(reach) AS DOUBLE) AS y_max FROM raw_posts
)
SELECT "column", n_pairs, r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.1 THEN 'negligible' WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.5 THEN 'moderate' WHEN abs(r) < 0.7 THEN 'strong' ELSE 'very strong' END AS strength, CASE WHEN r IS NULL THEN NULL WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction,
       x_mean, x_std, x_min, x_max, y_mean, y_std, y_min, y_max FROM p
