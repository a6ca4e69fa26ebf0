-- Log-log interactions standardized within each segment, sample deviation (DuckDB).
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
)
SELECT r.post_id, r.batch_id, r.platform, r.post_type,
       CASE WHEN nl >= 2 AND sl > 0 AND l IS NOT NULL THEN (l - ml) / sl ELSE 0.0 END AS likes_zscore,
       CASE WHEN nc >= 2 AND sc > 0 AND c IS NOT NULL THEN (c - mc) / sc ELSE 0.0 END AS comments_zscore,
       CASE WHEN ns >= 2 AND ss > 0 AND s IS NOT NULL THEN (s - ms) / ss ELSE 0.0 END AS shares_zscore
FROM r LEFT JOIN st ON r.platform = st.platform AND r.post_type = st.post_type
