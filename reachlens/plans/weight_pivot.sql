-- Platform by post type matrix of the mean shares weight (DuckDB).
WITH run AS (
  SELECT * FROM model_weights
  WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
)
SELECT platform, avg(gamma_shares) FILTER (WHERE post_type = 'Image') AS image,
       avg(gamma_shares) FILTER (WHERE post_type = 'Video') AS video,
       avg(gamma_shares) FILTER (WHERE post_type = 'Link') AS link
FROM run GROUP BY platform
