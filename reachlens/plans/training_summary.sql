-- Headline counts of the newest run and of trending raw posts (DuckDB).
WITH run AS (
  SELECT * FROM model_weights WHERE run_id = (SELECT run_id FROM model_weights ORDER BY trained_at DESC, run_id DESC LIMIT 1)
), r AS (
  SELECT platform, post_type, ln(reach + 1) AS y FROM raw_posts
  WHERE platform IS NOT NULL AND post_type IS NOT NULL AND reach IS NOT NULL
), t AS (SELECT platform, post_type, quantile_cont(y, 0.9) AS th FROM r GROUP BY ALL),
f AS (SELECT r.platform FROM r JOIN t ON r.platform = t.platform AND r.post_type = t.post_type WHERE r.y >= t.th),
p AS (SELECT platform, count(*) AS n FROM f GROUP BY platform)
SELECT (SELECT count(*) FROM run) AS n_segments, (SELECT count(DISTINCT platform) FROM run) AS n_platforms,
       (SELECT count(DISTINCT post_type) FROM run) AS n_post_types,
       (SELECT coalesce(sum(n), 0) FROM p) AS n_trending, (SELECT coalesce(sum(least(n, 5)), 0) FROM p) AS n_top_posts
