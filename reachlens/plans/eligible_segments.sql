-- Segments with at least 10 complete posts (DuckDB).
SELECT platform, post_type, count(*) AS n_samples
FROM raw_posts
WHERE platform IS NOT NULL AND post_type IS NOT NULL AND reach IS NOT NULL
  AND likes >= 0 AND comments >= 0 AND shares >= 0
GROUP BY platform, post_type HAVING count(*) >= 10
