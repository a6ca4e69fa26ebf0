-- Per platform, the five flagged posts with the highest log reach (DuckDB).
WITH r AS (
  SELECT post_id, batch_id, platform, post_type, CASE WHEN reach > -1 THEN ln(reach + 1) END AS reach_log
  FROM raw_posts
), t AS (
  SELECT platform, post_type, quantile_cont(reach_log, 0.9) AS threshold
  FROM r WHERE platform IS NOT NULL AND post_type IS NOT NULL AND reach_log IS NOT NULL
  GROUP BY platform, post_type
), f AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.platform ORDER BY r.reach_log DESC, r.post_id, r.batch_id) AS rk
  FROM r JOIN t ON r.platform = t.platform AND r.post_type = t.post_type
  WHERE r.reach_log >= t.threshold
)
SELECT platform, CAST(rk AS INTEGER) AS rank, post_id, batch_id, post_type, reach_log FROM f WHERE rk <= 5
