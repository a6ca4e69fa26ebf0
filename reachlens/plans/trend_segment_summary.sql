-- Per segment: threshold of log reach and the posts at or above it (DuckDB).
WITH r AS (
  SELECT platform, post_type, CASE WHEN reach > -1 THEN ln(reach + 1) END AS reach_log
  FROM raw_posts WHERE platform IS NOT NULL AND post_type IS NOT NULL
), t AS (
  SELECT platform, post_type, count(*) AS n_rows, count(reach_log) AS n_values,
         quantile_cont(reach_log, 0.9) AS threshold
  FROM r GROUP BY platform, post_type
)
SELECT t.platform, t.post_type, t.n_rows, t.n_values, t.threshold,
       CAST(count(CASE WHEN r.reach_log >= t.threshold THEN 1 END) AS BIGINT) AS n_trending,
       CASE WHEN t.n_values > 0 THEN count(CASE WHEN r.reach_log >= t.threshold THEN 1 END) / t.n_values END AS share_trending
FROM t JOIN r ON r.platform = t.platform AND r.post_type = t.post_type
GROUP BY t.platform, t.post_type, t.n_rows, t.n_values, t.threshold
