-- Posts at or above their segment's interpolated 90th percentile of log reach (DuckDB).
WITH r AS (
  SELECT post_id, batch_id, platform, post_type, CASE WHEN reach > -1 THEN ln(reach + 1) END AS reach_log
  FROM raw_posts
), t AS (
  SELECT platform, post_type, quantile_cont(reach_log, 0.9) AS threshold
  FROM r WHERE platform IS NOT NULL AND post_type IS NOT NULL AND reach_log IS NOT NULL
  GROUP BY platform, post_type
)
SELECT r.post_id, r.batch_id, r.platform, r.post_type, r.reach_log, t.threshold,
       CAST(CASE WHEN r.reach_log >= t.threshold THEN 1 ELSE 0 END AS INTEGER) AS is_trending
FROM r LEFT JOIN t ON r.platform = t.platform AND r.post_type = t.post_type
